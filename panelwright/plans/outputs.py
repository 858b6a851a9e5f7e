"""Output folders that are replaced without ever exposing a partial file.

Every output is written by Spark to a fresh staging folder and then renamed to
its final name in one file-system operation, so a reader sees either nothing or
a finished output. A run of a job writes into its own run folder; publishing a
run adds a marker file, and readers take the newest marker as the current set
of outputs. Nothing is deleted: an earlier run stays on disk, merely superseded.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Headed CSV: cells with commas or quotes are quoted, quotes doubled; a null
# is an empty cell and an empty string a quoted empty cell ("").
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "", "lineSep": "\n",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# Reading back, an unquoted empty cell is reported as the null text and a
# quoted one as the empty text. Spark maps both to null when they are equal, so
# the null text is set to one that no cell can hold; unquoted empty cells still
# read as null and "" stays an empty string.
# Cells may hold line breaks, so a file is read as a whole rather than line by line.
READ_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "\u0000", "lineSep": "\n", "multiLine": "true"}


# Present in a run's folder once the run is published.
PUBLISHED = "_published"
# Holds the state of the inputs that a run works on.
INPUT_STATE = "_inputs"


class FileSystem:
    """The Hadoop file system behind a path, as Spark itself sees it."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self._conf)

    def exists(self, p: str) -> bool:
        return bool(self._fs(p).exists(self._path(p)))

    def mkdirs(self, p: str) -> None:
        self._fs(p).mkdirs(self._path(p))

    def rename(self, src: str, dst: str) -> bool:
        return bool(self._fs(src).rename(self._path(src), self._path(dst)))

    def list_names(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self._fs(p).listStatus(self._path(p)))

    def write_text(self, p: str, text: str) -> None:
        out = self._fs(p).create(self._path(p), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, p: str) -> str:
        stream = self._fs(p).open(self._path(p))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            while True:
                line = reader.readLine()
                if line is None:
                    break
                lines.append(line)
            return "\n".join(lines)
        finally:
            stream.close()


class RunFolder:
    """The outputs of one run of a job, below ``root/runs/<run_key>``.

    ``run_key`` names the run; starting a job again with the same key resumes
    it, reusing every output already committed.
    """

    @classmethod
    def begin(cls, spark: SparkSession, root: str, run_key: str, input_state: str = "") -> RunFolder:
        """The run to work on under ``run_key``: the last one if it stopped before it was published, else a new one.

        A stopped run is only taken up again for the inputs it began with, as
        told by ``input_state``.

        The first run of a key lies in the folder of that name, later ones in
        ``<run_key>.2``, ``<run_key>.3`` and so on.
        """
        names = FileSystem(spark).list_names(f"{root.rstrip('/')}/runs")
        numbers = [int(n[len(run_key) + 1:]) for n in names
                   if n.startswith(f"{run_key}.") and n[len(run_key) + 1:].isdigit()]
        last = max([*numbers, 1])
        run = cls(spark, root, run_key if last == 1 else f"{run_key}.{last}")
        if run.done(PUBLISHED) or (run.done(INPUT_STATE) and run.fs.read_text(run.location(INPUT_STATE)) != input_state):
            run = cls(spark, root, f"{run_key}.{last + 1}")
        if not run.done(INPUT_STATE):
            run.fs.write_text(run.location(INPUT_STATE), input_state)
        return run

    def __init__(self, spark: SparkSession, root: str, run_key: str):
        self.spark = spark
        self.fs = FileSystem(spark)
        self.root = root.rstrip("/")
        self.run_key = run_key
        self.path = f"{self.root}/runs/{run_key}"
        self.fs.mkdirs(self.path)

    def location(self, name: str) -> str:
        return f"{self.path}/{name}"

    def done(self, name: str) -> bool:
        return self.fs.exists(self.location(name))

    def _commit(self, name: str, write) -> str:
        final = self.location(name)
        staging = f"{self.path}/_staging/{name.replace('/', '__')}-{uuid.uuid4().hex[:12]}"
        write(staging)
        parent = final.rsplit("/", 1)[0]
        self.fs.mkdirs(parent)
        self._move(staging, final)
        return final

    def _move(self, source: str, final: str) -> None:
        """Renames to ``final``; an output that is there already is moved aside first, since a rename would land inside it."""
        if self.fs.exists(final):
            aside = f"{self.path}/_superseded"
            self.fs.mkdirs(aside)
            if not self.fs.rename(final, f"{aside}/{uuid.uuid4().hex[:12]}"):
                raise OSError(f"could not replace {final}")
        if not self.fs.rename(source, final):
            raise OSError(f"could not commit {source} as {final}")

    def write_csv(self, name: str, df: DataFrame, sort_by: Sequence[str] = ()) -> str:
        """Headed CSV; quotes doubled inside quoted cells; null as an empty cell."""
        out = df.orderBy(*sort_by) if sort_by else df
        return self._commit(name, lambda p: out.write.options(**CSV_OPTIONS).csv(p))

    def write_csv_split(self, names: dict, df: DataFrame, split_by: str, sort_by: Sequence[str],
                        on_commit=None) -> list[str]:
        """Write one headed CSV output per value of ``split_by`` in one job.

        ``names`` maps each value to its output name. The rows are sorted by
        ``split_by`` and ``sort_by`` once and written partitioned by
        ``split_by``; each value's folder is then committed by rename, in the
        order of ``names``, and ``on_commit`` is called with its name. A value
        without rows gets a header-only output.
        """
        staging = f"{self.path}/_staging/split-{uuid.uuid4().hex[:12]}"
        wanted = df.where(F.col(split_by).isin(*names))
        wanted.orderBy(split_by, *sort_by).write.partitionBy(split_by).options(**CSV_OPTIONS).csv(staging)
        columns = [c for c in df.columns if c != split_by]
        committed = []
        for value, name in names.items():
            part = f"{staging}/{split_by}={value}"
            if self.fs.exists(part):
                final = self.location(name)
                self.fs.mkdirs(final.rsplit("/", 1)[0])
                self._move(part, final)
            else:
                empty = df.sparkSession.createDataFrame([], df.select(*columns).schema)
                self._commit(name, lambda p: empty.coalesce(1).write.options(**CSV_OPTIONS).csv(p))
            committed.append(name)
            if on_commit is not None:
                on_commit(name)
        return committed

    def write_parquet(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        return self._commit(name, lambda p: writer.parquet(p))

    def read_parquet(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.location(name))

    def publish(self) -> None:
        """Make this run the current one for readers of ``root``."""
        marker_dir = f"{self.root}/published"
        self.fs.mkdirs(marker_dir)
        stamp = f"{time.time_ns():020d}"
        self.fs.write_text(f"{marker_dir}/{stamp}-{uuid.uuid4().hex[:8]}", self.run_key)
        if not self.done(PUBLISHED):
            self.fs.write_text(self.location(PUBLISHED), "")


def current_run(spark: SparkSession, root: str) -> str | None:
    """Path of the most recently published run below ``root``, or None."""
    fs = FileSystem(spark)
    markers = fs.list_names(f"{root.rstrip('/')}/published")
    if not markers:
        return None
    key = fs.read_text(f"{root.rstrip('/')}/published/{markers[-1]}").strip()
    return f"{root.rstrip('/')}/runs/{key}"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV output back with an explicit schema."""
    return spark.read.schema(schema).options(**READ_CSV_OPTIONS).csv(path)
