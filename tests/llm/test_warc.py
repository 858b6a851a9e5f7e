"""Web archives: written, read back and compared with the pages. All pages are made up."""

import base64
import gzip
import hashlib
from pathlib import Path

from panelwright.llm.warc import VERSION, read_warc, write_warc

_INSIDE = VERSION + "WARC-Type: response\r\nWARC-Record-ID: <page:66>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"

PAGES = [(i, f"http://a.example/{i}", f"<p>{i % 7}</p>" * (i % 9)) for i in range(60)] + [
    (100, "http://b.example/ä b", "<p>ü\r\n\r\n</p>\r\n"), (101, None, None), (102, "", ""), (None, "http://c.example", "<p>no id</p>"),
    # Payloads that hold whole records, pieces of them, or only the text that opens one.
    (103, "http://d.example", _INSIDE), (104, "http://d.example", "x" + _INSIDE * 3 + "y"), (105, "http://d.example", VERSION * 5),
    (106, "http://d.example", VERSION + "Content-Length: 99999\r\n\r\n"), (107, "http://d.example", "long " * 60_000 + VERSION), (108, "x", _INSIDE)]


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload.encode()).digest()).decode()


def expected(pages, least_bytes):
    last = {}
    for i, _, payload in pages:
        if i is not None:
            last[payload or ""] = max(i, last.get(payload or "", i))
    rows = []
    for i, _, payload in pages:
        payload = payload or ""
        original = i if i is None or len(payload.encode()) < least_bytes else last[payload]
        rows.append((f"page:{i if i is not None else ''}", "response" if original == i else "revisit", None if original == i else f"page:{original}",
                     len(payload.encode()), digest(payload), payload if original == i else None))
    return sorted(rows, key=str)


def read(spark, folder):
    return sorted(((r.record_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, r.payload) for r in read_warc(spark, folder).collect()), key=str)


def test_pages_come_back(spark, scratch):
    pages = spark.createDataFrame([(*p, "x", 1) for p in PAGES], "page_id long, url string, payload string, file string, at int").repartition(3)
    write_warc(pages, f"{scratch}/a")
    assert read(spark, f"{scratch}/a") == expected(PAGES, 0)
    files = [gzip.decompress(f.read_bytes()) for f in Path(f"{scratch}/a").glob("*.gz")]
    assert files and all(f.startswith(VERSION.encode()) and f.endswith(b"\r\n\r\n") for f in files if f)

    # Files read in many places at once, with borders anywhere in records.
    write_warc(pages.coalesce(1), f"{scratch}/b", least_bytes=30, compression="none")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 20_011)
    try:
        assert spark.read.text(f"{scratch}/b").rdd.getNumPartitions() > 10
        assert read(spark, f"{scratch}/b") == expected(PAGES, 30)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_repeated_rows_and_no_pages(spark, scratch):
    rows = [(1, "u", "same"), (1, "u", "same"), (2, "u", "same"), (2, "u", "same"), (2, "u", "other")]
    write_warc(spark.createDataFrame(rows, "page_id long, url string, payload string"), f"{scratch}/c")
    assert read(spark, f"{scratch}/c") == expected(rows, 0)
    write_warc(spark.createDataFrame([], "page_id long, url string, payload string"), f"{scratch}/d")
    assert read(spark, f"{scratch}/d") == []
