"""Web archives in the WARC format, written and read in parallel.

A WARC file is a row of records, each with its length in its header, so only a
reader that starts at the beginning knows where the next record begins. To read
a large file in many places at once, every occurrence of the text that opens a
record is taken as a candidate, also those inside payloads, and its header
tells where its successor would begin. Starting at the first candidate of each
file, pointer jumping (every round doubles how far the links reach) then finds
all candidates that the chain of records passes through. The others are parts
of payloads and return to the records that hold them.

Payloads that occur several times are stored once; the other records refer to
that one (``revisit``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwright.llm.staging import staged

VERSION = "WARC/1.1\r\n"

_BASE32 = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _sha1_base32(column: str) -> str:
    """SHA-1 in base 32: eight times 20 bits, four characters each."""
    groups = ", ".join(f"lpad(conv(substring(sha1({column}), {5 * i + 1}, 5), 16, 32), 4, '0')" for i in range(8))
    return f"translate(concat({groups}), '{_BASE32[0]}', '{_BASE32[1]}')"


def with_originals(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Adds ``payload_bytes``, ``payload_digest`` and ``refers_to``.

    Of the rows whose payloads are equal and hold at least ``least_bytes``
    bytes, the one with the largest ``page_id`` is the original; the others'
    ``refers_to`` names it. Rows without id, and all rows that share the
    original's id, stay for themselves.
    """
    spark = pages.sparkSession
    known = pages.withColumn("payload_bytes", F.octet_length("payload").cast("long")).withColumn("payload_digest", F.expr(_sha1_base32("payload")))
    # A payload that very many pages share is spread over shares of it.
    share = F.pmod(F.xxhash64("page_id"), F.lit(int(spark.conf.get("spark.sql.shuffle.partitions"))))
    ids = known.where((F.col("payload_bytes") >= least_bytes) & F.col("page_id").isNotNull()).select(
        "page_id", F.col("payload_digest").alias("digest"), share.alias("share"))
    shares = ids.groupBy("digest", "share").agg(F.max("page_id").alias("last"), F.min("page_id").alias("first"))
    originals = shares.groupBy("digest").agg(F.max("last").alias("original"), F.min("first").alias("first")).where("first != original")
    copies = staged(
        ids.join(shares.join(originals.select("digest", "original"), "digest").select("digest", "share", "original"), ["digest", "share"])
        .where("page_id != original").select("page_id", "digest", "original").distinct(), "copies")
    return known.join(copies.withColumnRenamed("page_id", "of"), (F.col("page_id") == F.col("of")) & (F.col("payload_digest") == F.col("digest")), "left").select(
        *known.columns, F.col("original").alias("refers_to"))


def write_warc(pages: DataFrame, folder: str, least_bytes: int = 0, compression: str = "gzip") -> None:
    """Writes one record per row of ``pages`` into WARC files in the new ``folder``.

    ``pages`` needs ``page_id``, ``url`` and ``payload``, a text that is stored
    in UTF-8 (null: empty); other columns are ignored. Records are named
    ``page:<page_id>``. ``compression="none"`` gives files that many tasks can
    read at once. Repeated rows are kept; an empty table gives no records.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.regexp_replace(F.col("url").cast("string"), r"\s+", "%20").alias("url"),
                         F.coalesce(F.col("payload").cast("string"), F.lit("")).alias("payload"))
    http = "'HTTP/1.1 200 OK\\r\\nContent-Type: text/html; charset=utf-8\\r\\nContent-Length: ' || payload_bytes || '\\r\\n\\r\\n'"
    rows = with_originals(pages, least_bytes).withColumn("http", F.expr(http)).withColumn(
        "body", F.expr("CASE WHEN refers_to IS NULL THEN payload ELSE '' END"))
    record = F.expr(f"""concat(
        'WARC/1.1\\r\\nWARC-Type: ', if(refers_to IS NULL, 'response', 'revisit'),
        '\\r\\nWARC-Record-ID: <page:', coalesce(cast(page_id AS string), ''), '>\\r\\nWARC-Date: ',
        date_format(to_utc_timestamp(current_timestamp(), current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        coalesce('\\r\\nWARC-Target-URI: ' || url, ''),
        '\\r\\nWARC-Payload-Digest: sha1:', payload_digest,
        coalesce('\\r\\nWARC-Refers-To: <page:' || refers_to || '>\\r\\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest', ''),
        '\\r\\nContent-Type: application/http; msgtype=response\\r\\nContent-Length: ', octet_length(http) + octet_length(body),
        '\\r\\n\\r\\n', http, body, '\\r\\n')""")
    rows.select(record.alias("value")).write.option("lineSep", "\r\n").option("compression", compression).text(folder)


def _candidates(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """What follows each ``VERSION`` in the files; and its offset in its file (``at``) and that of its successor (``next``).

    What precedes the first ``VERSION`` of a file, normally nothing, has a negative offset.
    """
    pieces = staged(
        spark.read.option("lineSep", VERSION).text(folder).select(
            F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("row"), F.octet_length("value").cast("long").alias("size"),
            F.expr("CASE WHEN instr(value, '\\r\\n\\r\\n') > 0 THEN substring_index(value, '\\r\\n\\r\\n', 1) END").alias("head"), "value")
        .withColumn("length", F.octet_length("head") + 8 + F.expr(
            "try_cast(regexp_extract('\\r\\n' || head, '(?i)\\r\\nContent-Length:[ \\\\t]*([0-9]+)[ \\\\t]*(\\r|$)', 1) AS bigint)"))
        .select("file", "split", "row", "size", "length", "value"), "pieces")
    # Offsets count the bytes before a piece in its file: only these few numbers of each record are sorted.
    sizes = pieces.select("file", "split", "row", "size", "length")
    before = Window.partitionBy("file").orderBy("split", "row").rowsBetween(Window.unboundedPreceding, -1)
    step = len(VERSION)
    placed = sizes.withColumn("at", F.coalesce(F.sum(F.col("size") + step).over(before), F.lit(0)) - step).select(
        "file", "row", "at", (F.col("at") + step + F.col("length")).alias("next"))
    return pieces, placed


def _on_chain(candidates: DataFrame) -> DataFrame:
    """The candidates (``file``, ``at``, ``row``), with whether the chain of records from their file's start passes them (``chained``).

    Most records are followed by the next candidate. Such rows of candidates
    count as one link, from where the chain enters them to their last one
    (``stop``), so only links that skip candidates take part in the jumping.
    """
    along = Window.partitionBy("file").orderBy("at")
    ahead = Window.partitionBy("file").orderBy(F.desc("at"))
    rows = staged(candidates.withColumn("straight", F.coalesce(F.col("next") == F.lead("at").over(along), F.lit(False))).withColumn(
        "stop", F.last(F.when(~F.col("straight"), F.col("at")), ignorenulls=True).over(ahead)), "rows")
    entries = rows.select("file", F.col("at").alias("next"), F.col("stop").alias("to"))
    start = rows.where("at = 0").select("file", F.col("at").alias("entry"), "stop")
    skips = rows.where("at = stop").select("file", "at", "next").join(entries, ["file", "next"], "left").select(
        "file", "at", F.col("next").alias("entry"), F.col("to"))
    links = skips.join(start.select("file", F.col("stop").alias("at"), F.lit(True).alias("first")), ["file", "at"], "left").select(
        "file", "at", "entry", "to", F.col("to").alias("stop"), F.coalesce("first", F.lit(False)).alias("reached"))
    count = -1
    while True:
        links = staged(links, "links")
        reached = links.where("reached").count()
        if reached == count:
            break
        count = reached
        hit = links.where("reached AND to IS NOT NULL").select("file", F.col("to").alias("at"), F.lit(True).alias("hit")).distinct()
        beyond = links.select("file", F.col("at").alias("to"), F.col("to").alias("beyond"))
        links = links.join(hit, ["file", "at"], "left").join(beyond, ["file", "to"], "left").select(
            "file", "at", "entry", F.col("beyond").alias("to"), "stop", (F.col("reached") | F.coalesce("hit", F.lit(False))).alias("reached"))
    passed = start.union(links.where("reached AND stop IS NOT NULL").select("file", "entry", "stop"))
    return rows.drop("stop").join(passed.withColumnRenamed("entry", "at"), ["file", "at"], "left").select(
        "file", "at", "row", F.coalesce(F.last("stop", ignorenulls=True).over(along) >= F.col("at"), F.lit(False)).alias("chained"))


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the WARC files in ``folder``.

    Returns ``record_id``, ``record_type``, ``target_uri``, ``refers_to``
    (null where a record has none), ``payload_bytes``, ``payload_digest``
    (SHA-1 in base 32) and ``payload``. Of a revisit, which holds no payload,
    they are the ones that its headers state, and ``payload`` is null.
    """
    pieces, candidates = _candidates(spark, folder)
    along = Window.partitionBy("file").orderBy("at")
    owned = _on_chain(candidates).select(
        "row", F.last(F.when(F.col("chained"), F.col("row")), ignorenulls=True).over(along).alias("owner"),
        (F.col("chained") & F.lead("chained", 1, True).over(along)).alias("whole"))
    # Few records hold the opening text of others: only their pieces are brought together.
    torn = staged(owned.where("NOT whole").select("row", "owner"), "torn")
    whole = pieces.join(torn, "row", "left_anti").select("value")
    joined = pieces.select("row", "value").join(torn.where("owner IS NOT NULL"), "row").groupBy("owner").agg(
        F.array_sort(F.collect_list(F.struct("row", "value"))).alias("parts")).select(F.array_join("parts.value", VERSION).alias("value"))
    return _records(whole.union(joined))


def _records(values: DataFrame) -> DataFrame:
    def field(name: str) -> str:
        return f"nullif(regexp_extract('\\r\\n' || head, '(?i)\\r\\n{name}:[ \\\\t]*([^\\r]*)', 1), '')"

    parsed = values.withColumn("head", F.expr("substring_index(value, '\\r\\n\\r\\n', 1)")).select(
        F.expr(f"trim(BOTH '<>' FROM {field('WARC-Record-ID')})").alias("record_id"), F.expr(field("WARC-Type")).alias("record_type"),
        F.expr(field("WARC-Target-URI")).alias("target_uri"), F.expr(f"trim(BOTH '<>' FROM {field('WARC-Refers-To')})").alias("refers_to"),
        F.expr(f"substring_index({field('WARC-Payload-Digest')}, ':', -1)").alias("stated"),
        # The block without the two line ends after it.
        F.expr(f"substring(CAST(value AS BINARY), octet_length(head) + 5, CAST({field('Content-Length')} AS INT))").alias("block"))
    parts = parsed.withColumn("text", F.expr("CAST(block AS STRING)")).withColumn("head", F.expr("substring_index(text, '\\r\\n\\r\\n', 1)")).withColumn(
        "payload", F.expr("CASE WHEN record_type != 'revisit' THEN CAST(substring(block, octet_length(head) + 5) AS STRING) END"))
    return parts.select(
        "record_id", "record_type", "target_uri", "refers_to",
        F.expr(f"coalesce(CAST(octet_length(payload) AS BIGINT), CAST({field('Content-Length')} AS BIGINT))").alias("payload_bytes"),
        F.expr(f"coalesce({_sha1_base32('payload')}, stated)").alias("payload_digest"), "payload")
