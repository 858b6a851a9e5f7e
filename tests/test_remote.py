"""The remote source: one request per spec, answers parsed like stored bodies."""

import os
import time
import urllib.error
import urllib.request

import pytest
from pyspark.sql import types as T

from panelwright.sources.remote import _Reader, cache_name, remote_lines, with_format

SPECS = T.StructType([
    T.StructField("spec_id", T.LongType()), T.StructField("measure_column", T.StringType()),
    T.StructField("source_url", T.StringType()),
])

# Made-up service answers: a labelled CSV with a quoted label, and one whose
# code column is TRANSACTION.
ANSWERS = {
    1: 'REF_AREA,Reference area,MEASURE,Measure,TIME_PERIOD,OBS_VALUE\r\n'
       'SWE,"Rate, ""x"" y",UNE_LF,Rate,2020,8.3\r\n\r\nNOR,Norway,UNE_LF,Rate,2021,NA\r\n',
    2: 'REF_AREA,TRANSACTION,TIME_PERIOD,OBS_VALUE\nFIN,B1GQ,2020,-2.49\nFIN,B1GQ,2021',
}


def test_remote_lines_from_cached_answers(spark, tmp_path):
    urls = {1: "https://stats.invalid/data/A?startPeriod=1983", 2: "https://stats.invalid/data/B",
            3: "https://stats.invalid/data/C?format=csv"}
    # Spec 3 has no saved answer and its host does not exist.
    for spec_id, body in ANSWERS.items():
        with open(os.path.join(tmp_path, cache_name(with_format(urls[spec_id]))), "w", newline="") as f:
            f.write(body)
    specs = spark.createDataFrame(
        [(1, "MEASURE", urls[1]), (2, "TRANSACTION", urls[2]), (3, "MEASURE", urls[3])], SPECS)
    with pytest.raises(RuntimeError, match="spec 3"):
        remote_lines(spark, specs, str(tmp_path), timeout=1, retries=0)
    got = {tuple(r) for r in remote_lines(spark, specs.where("spec_id < 3"), str(tmp_path), timeout=1, retries=0)
           .collect()}
    assert got == {
        (1, 1, "SWE", "UNE_LF", None, "2020", "8.3"),
        (1, 2, "NOR", "UNE_LF", None, "2021", None),
        (2, 1, "FIN", None, "B1GQ", "2020", "-2.49"),
    }


@pytest.mark.parametrize(("failure", "requests"), [
    (urllib.error.HTTPError("https://x", 503, "busy", None, None), 1), (TimeoutError(), 3)])
def test_an_error_status_is_an_answer(monkeypatch, failure, requests):
    sent = []

    def answer(url, timeout):
        sent.append(url)
        raise failure

    monkeypatch.setattr(urllib.request, "urlopen", answer)
    monkeypatch.setattr(time, "sleep", lambda seconds: None)
    reader = _Reader({"requests": '[{"spec_id": 1, "url": "https://x"}]', "retries": "2"})
    assert [r[2:] for r in reader.read(reader.partitions()[0])] == [(getattr(failure, "code", None), None)]
    assert len(sent) == requests


def test_format_is_requested_once():
    assert with_format("https://x/data?a=1") == "https://x/data?a=1&format=csvfilewithlabels"
    assert with_format("https://x/data") == "https://x/data?format=csvfilewithlabels"
    assert with_format("https://x/data?format=csv") == "https://x/data?format=csv"
