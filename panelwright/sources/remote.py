"""Reading observation CSV straight from a remote statistics service.

``RemoteSource`` is a Spark Python data source (format ``panel_remote``) with
one input partition per request, so requests run in parallel on executors and
never pass through the driver. It only transfers bytes: each partition yields
one row, ``spec_id, url, status_code, body``; the body is then parsed by the
same Spark expressions as stored bodies (``panelwright.sources.responses``).

Each request asks for the labelled CSV format unless its URL names a format,
waits at most ``timeout`` seconds and is sent once; ``retries`` allows more
attempts where no answer came. An HTTP error status is an answer. A ``cache_dir`` option names a folder of saved responses: a URL whose
file ``<sha1 of url>.csv`` is there is answered from it, without a request
(for offline runs and repeatable tests). Task retries repeat requests and may
see revised data, so callers persist the result once read.
"""

from __future__ import annotations

import hashlib
import json
import os
import sys
import time
import urllib.request
from collections.abc import Iterator, Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from panelwright.session import fresh_dir
from panelwright.sources.responses import LINE_COLUMNS, parse_bodies

FORMAT = "panel_remote"
SCHEMA = "spec_id bigint, url string, status_code int, body string"


def with_format(url: str) -> str:
    """The URL asking for labelled CSV, unless it already names a format."""
    if "format=" in url:
        return url
    return url + ("&" if "?" in url else "?") + "format=csvfilewithlabels"


def cache_name(url: str) -> str:
    return hashlib.sha1(url.encode("utf-8")).hexdigest() + ".csv"


class _Request(InputPartition):
    def __init__(self, spec_id: int, url: str):
        self.spec_id = spec_id
        self.url = url


class _Reader(DataSourceReader):
    def __init__(self, options: dict):
        self.requests = json.loads(options["requests"])
        self.timeout = float(options.get("timeout", 60))
        self.retries = int(options.get("retries", 0))
        self.cache_dir = options.get("cache_dir")

    def partitions(self) -> Sequence[InputPartition]:
        return [_Request(int(r["spec_id"]), with_format(r["url"])) for r in self.requests]

    def _fetch(self, url: str) -> tuple[int | None, str | None]:
        if self.cache_dir:
            path = os.path.join(self.cache_dir, cache_name(url))
            if os.path.exists(path):
                with open(path, encoding="utf-8", newline="") as f:
                    return 200, f.read()
        for attempt in range(self.retries + 1):
            if attempt:
                time.sleep(min(2 ** (attempt - 1), 10))
            try:
                with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                    return resp.status, resp.read().decode("utf-8")
            except urllib.error.HTTPError as err:
                return err.code, None
            except OSError:
                continue
        return None, None

    def read(self, partition: _Request) -> Iterator[tuple]:
        status, body = self._fetch(partition.url)
        yield (partition.spec_id, partition.url, status, body)


class RemoteSource(DataSource):
    """``spark.read.format("panel_remote").option("requests", json)``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _Reader(self.options)


def read_remote(spark: SparkSession, requests: Sequence[tuple[int, str]], cache_dir: str | None = None,
                timeout: float = 60, retries: int = 0) -> DataFrame:
    """One row per request: ``spec_id, url, status_code, body``."""
    # The reader runs in Python workers; shipping this module's code with it
    # lets executors run it without an installed copy of the package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(RemoteSource)
    reader = (spark.read.format(FORMAT)
              .option("requests", json.dumps([{"spec_id": s, "url": u} for s, u in requests]))
              .option("timeout", str(timeout)).option("retries", str(retries)))
    if cache_dir:
        reader = reader.option("cache_dir", cache_dir)
    return reader.load()


def remote_lines(spark: SparkSession, specs: DataFrame, cache_dir: str | None = None,
                 timeout: float = 60, retries: int = 0) -> DataFrame:
    """Every spec's observations straight from the service, one request per
    spec (its ``source_url``), as raw text lines: ``spec_id`` and the
    accepted records of the answer, numbered from 1. The answers are saved in
    the shared folder before they are parsed. If a request failed, an error
    names the specs and their status."""
    requests = [(int(r["spec_id"]), r["source_url"]) for r in specs.select("spec_id", "source_url").collect()]
    path = fresh_dir(spark, "remote-answers")
    read_remote(spark, requests, cache_dir, timeout, retries).write.parquet(path)
    answers = spark.read.schema(SCHEMA).parquet(path)
    failed = answers.where("status_code is null or status_code != 200").select("spec_id", "status_code").collect()
    if failed:
        raise RuntimeError("no answer for " + ", ".join(f"spec {r[0]} (status {r[1]})" for r in sorted(failed)))
    # Each answer is its own "request": its spec gives the measure column.
    keyed = answers.withColumn("request_id", F.col("spec_id"))
    rules = keyed.select("request_id", "spec_id").join(specs.select("spec_id", "measure_column"), "spec_id")
    parsed = parse_bodies(keyed.select("request_id", "body"), rules).where(F.col("status") == "ok")
    return parsed.select(F.col("request_id").alias("spec_id"), *LINE_COLUMNS[1:])
