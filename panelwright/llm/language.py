"""Identifies the language of texts from several kinds of evidence at once.

Four sources speak for a language: the text itself (byte trigrams under a model
per language), the language that its markup or record declares, a language code
in its address (a path segment, a host label or the top-level domain), and what
its host usually publishes. Each is a likelihood or a prior, learnt from the
rows themselves, and Bayes' rule combines them. Hosts with few rows lean on the
overall shares, those with many on their own. The languages, too, are those that
the rows declare. One more class stands for text in none of them: it wins where
a text fits even its best language far worse than that language's own texts do.

Rows need the columns ``text``, ``declared``, ``address`` and ``host``; all may
be null, and missing evidence does not count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.llm.staging import staged
from panelwright.llm.words import text_blocks

#: Share of all declared rows, and number of rows, that a language needs to be learnt.
LEAST_SHARE = 0.001
LEAST_ROWS = 5
#: Rows that a host's prior borrows from the overall shares.
BORROWED = 20.0
#: Trigrams of running text repeat each other's evidence; each counts as this share of an independent one.
TEXT_WEIGHT = 0.2
#: A language is accepted above this posterior probability.
ACCEPTED = 0.5
#: Share of rows expected to be in none of the languages.
FOREIGN = 1e-4
#: Standard deviations below its language's usual fit at which a text counts as foreign as well.
FAR = 8.0
#: Letters of the texts that tell how well a language's own texts fit.
LONG = 100

_TABLE_BITS = 16
_LETTER = np.zeros(256, dtype=np.uint32)
_LETTER[65:91] = _LETTER[97:123] = np.arange(1, 27)
_LETTER[128:] = np.arange(27, 155)


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table positions of the trigrams around all letters, and the number before each text."""
    codes = _LETTER[data]
    before, after = np.roll(codes, 1), np.roll(codes, -1)
    filled = offsets[:-1] < offsets[1:]
    before[offsets[:-1][filled]] = 0
    after[offsets[1:][filled] - 1] = 0
    places = (before * np.uint32(0x9E3779B1) ^ codes * np.uint32(0x85EBCA77) ^ after * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
    used = codes > 0
    return places[used] >> np.uint32(32 - _TABLE_BITS), np.concatenate([[0], np.cumsum(used)])[offsets]


def _count(languages: tuple[str, ...]):
    """Trigram counts per declared language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), 1 << _TABLE_BITS), dtype=np.int64)
        for batch in batches:
            declared = np.array([languages.index(x) if x in languages else -1 for x in batch["declared"].to_pylist()])
            for first, data, offsets in text_blocks(batch["text"]):
                grams, own = _trigrams(data, offsets)
                at = np.repeat(declared[first:first + len(own) - 1], np.diff(own))
                counts += np.bincount((at * (1 << _TABLE_BITS) + grams)[at >= 0], minlength=counts.size).reshape(counts.shape)
        language, gram = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(language.astype(np.int32)), pa.array(gram.astype(np.int32)), pa.array(counts[language, gram])], ["language", "gram", "n"])

    return run


def _likelihoods(model):
    """Replaces ``text`` by its log likelihood under each language, relative to the best one, and the best one's mean (``fit``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = model.value
            sums = np.zeros((batch.num_rows, table.shape[1]))
            letters = np.zeros(batch.num_rows, dtype=np.int64)
            for first, data, offsets in text_blocks(batch["text"]):
                grams, own = _trigrams(data, offsets)
                last = first + len(own) - 1
                letters[first:last] = np.diff(own)
                full = letters[first:last] > 0
                if full.any():
                    sums[first:last][full] = np.add.reduceat(table[grams], own[:-1][full], axis=0)
            fit = sums.max(axis=1) / np.maximum(letters, 1)
            sums = TEXT_WEIGHT * (sums - sums.max(axis=1, keepdims=True))
            names = [c for c in batch.schema.names if c != "text"]
            likelihood = pa.ListArray.from_arrays(
                pa.array(np.arange(len(sums) + 1) * table.shape[1], pa.int32()), pa.array(sums.reshape(-1)))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in names), likelihood, pa.array(letters), pa.array(fit)], [*names, "likelihood", "letters", "fit"])

    return run


def address_code(address: Column, languages: tuple[str, ...]) -> Column:
    """The language code in an address: a path segment or host label, else the top-level domain; null without one."""
    codes = "|".join(languages)
    lower = F.lower(address)
    segment = F.regexp_extract(lower, rf"(?:://|/)({codes})(?:[/?#.]|$)", 1)
    domain = F.regexp_extract(lower, rf"^(?:[a-z]+://)?[^/?#]*\.({codes})(?:[:/?#]|$)", 1)
    return F.when(segment != "", segment).when(domain != "", domain)


def declared_languages(codes: DataFrame) -> tuple[str, ...]:
    """The language codes in the only column of ``codes`` that enough rows have, most frequent first."""
    found = codes.toDF("code").where("code IS NOT NULL").groupBy("code").count().orderBy(F.desc("count"), "code").collect()
    least = max(LEAST_ROWS, LEAST_SHARE * sum(r["count"] for r in found))
    return tuple(r["code"] for r in found if r["count"] >= least)


def identify(rows: DataFrame, keys: tuple[str, ...], languages: tuple[str, ...] | None = None) -> DataFrame:
    """``keys`` of every row with its ``language``, ``confidence`` and whether it is ``accepted``.

    ``languages`` are two-letter codes; without them, those that the rows
    declare. The language is null for rows without any letter in their text,
    for text in none of the languages, and for all rows if no language is
    declared: nothing tells then what one looks like. Such rows are never
    accepted, nor are those for which two languages are equally likely. An
    unknown declared language or host is evidence of nothing. Repeated rows are
    kept; an empty table gives none.
    """
    spark = rows.sparkSession
    code = F.regexp_extract(F.lower(F.trim(F.col("declared").cast("string"))), "^([a-z][a-z])([-_].*)?$", 1)
    if languages is None:
        languages = declared_languages(rows.select(F.when(code != "", code)))
    if not languages:
        return rows.select(*keys, F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("confidence"), F.lit(False).alias("accepted"))
    rows = rows.select(*keys, F.col("text").cast("string").alias("text"), F.when(code.isin(*languages), code).alias("declared"),
                       address_code(F.col("address").cast("string"), languages).alias("suffix"), F.col("host").cast("string").alias("host"))
    counts = np.full((1 << _TABLE_BITS, len(languages)), 0.5)
    counted = rows.select("text", "declared").mapInArrow(_count(languages), "language int, gram int, n long").groupBy(
        "language", "gram").agg(F.sum("n").alias("n")).toArrow()
    counts[counted["gram"].to_numpy(), counted["language"].to_numpy()] += counted["n"].to_numpy()
    model = spark.sparkContext.broadcast(np.log(counts / counts.sum(axis=0)))

    others = rows.drop("text").schema
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others) + ", likelihood array<double>, letters long, fit double"
    read = staged(rows.mapInArrow(_likelihoods(model), schema), "likelihoods")
    by_text = F.element_at(F.array(*map(F.lit, languages)), F.array_position("likelihood", F.lit(0.0)).cast("int"))
    clear = read.where("letters > 0 AND size(filter(likelihood, x -> x = 0)) = 1").select(by_text.alias("language"), "declared", "suffix", "host")

    tallies = clear.groupBy("language", "declared", "suffix").count().collect()
    total = sum(r["count"] for r in tallies)
    shares = {x: (1 + sum(r["count"] for r in tallies if r["language"] == x)) / (len(languages) + total) for x in languages}

    def evidence(column: str, language: str) -> Column:
        """log P(code | language), over rows that have a code."""
        own = [r for r in tallies if r["language"] == language and r[column]]
        n = sum(r["count"] for r in own)
        found = {c: sum(r["count"] for r in own if r[column] == c) for c in languages}
        return reduce(lambda chain, c: chain.when(F.col(column) == c, F.lit(float(np.log((found[c] + 1) / (n + len(languages)))))),
                      languages[1:], F.when(F.col(column) == languages[0], F.lit(float(np.log((found[languages[0]] + 1) / (n + len(languages))))))
                      ).otherwise(F.lit(0.0))

    hosts = clear.where("host is not null").groupBy(F.col("host").alias("publisher")).agg(
        F.count("*").alias("published"), *(F.count_if(F.col("language") == x).alias(f"published_{x}") for x in languages))
    usual = {r[0]: r[1:] for r in read.where((F.col("letters") >= LONG) & (F.col("declared") == by_text)).groupBy("declared").agg(
        F.avg("fit"), F.coalesce(F.stddev("fit"), F.lit(0.0))).collect()}
    # Without long texts of a language nothing is known about its usual fit, and any fit will do.
    bounds = F.array(*(F.lit(float(usual[x][0] - FAR * max(usual[x][1], 0.1)) if x in usual else float("-inf")) for x in languages))
    bound = F.element_at(bounds, F.array_position("likelihood", F.lit(0.0)).cast("int"))
    codes = F.when(F.col("declared").isNull(), 0).otherwise(1) + F.when(F.col("suffix").isNull(), 0).otherwise(1)
    foreign = TEXT_WEIGHT * F.col("letters") * (bound - F.col("fit")) + float(np.log(FOREIGN)) - codes * float(np.log(len(languages)))

    fused = read.join(hosts, F.col("host") == F.col("publisher"), "left")
    scores = F.array(*(
        F.col("likelihood")[i] + evidence("declared", x) + evidence("suffix", x)
        + F.log((F.coalesce(f"published_{x}", F.lit(0)) + BORROWED * shares[x]) / (F.coalesce("published", F.lit(0)) + BORROWED))
        for i, x in enumerate(languages)), foreign)
    best = F.array_max("scores")
    language = F.element_at(F.array(*map(F.lit, languages), F.lit(None).cast("string")), F.array_position("scores", best).cast("int"))
    confidence = 1 / F.aggregate("scores", F.lit(0.0), lambda total, score: total + F.exp(score - best))
    named = (F.col("letters") > 0) & language.isNotNull()
    return fused.select(*(read[k] for k in keys), scores.alias("scores"), "letters").select(
        *keys, F.when(named, language).alias("language"), F.when(named, confidence).otherwise(0.0).alias("confidence"),
        (named & (confidence > ACCEPTED)).alias("accepted"))


def document_rows(docs: DataFrame) -> DataFrame:
    """Evidence of plain documents: their recorded language, and their source as host."""
    return docs.select("doc_id", "text", F.col("lang").alias("declared"), F.lit(None).cast("string").alias("address"), F.col("source").alias("host"))


def page_rows(pages: DataFrame) -> DataFrame:
    """Evidence of web pages: text without markup, the ``lang`` attribute, the address and its host."""
    html = F.col("html").cast("string")
    text = F.regexp_replace(F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->", " "), r"<[^>]*>", " ")
    declared = F.regexp_extract(html, r"(?i)<html[^>]*\blang\s*=\s*[\"']?([a-zA-Z]+)", 1)
    host = F.regexp_extract(F.lower("url"), r"^[a-z]+://(?:[^/@]*@)?([^/:?#]+)", 1)
    return pages.select("page_id", text.alias("text"), F.when(declared != "", declared).alias("declared"),
                        F.col("url").alias("address"), F.when(host != "", host).alias("host"))
