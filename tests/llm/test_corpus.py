"""Each corpus operator against a plain Python version of the same rule. Texts are made up for the tests."""

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from panelwright.llm import (
    benchmark_leaks, id_files, language, licences, line_dedup, lm_scores, packing, shingle_join, toxicity, vector_dups)
from panelwright.llm.tokens import TokenEncoder, tokenizer_path


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingles(text):
    w = words(text)
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


@pytest.fixture(scope="module")
def ids(texts):
    from tokenizers import Tokenizer

    encoded = Tokenizer.from_file(tokenizer_path()).encode_batch([t or "" for _, t in texts], add_special_tokens=False)
    return {i: x.ids for (i, _), x in zip(texts, encoded, strict=True)}


def test_names_of_added_tokens_in_texts():
    from tokenizers import Tokenizer

    # Made-up texts that hold the name of the tokenizer's end mark.
    texts = ["one <|endoftext|> two", "plain words", "<|endoftext|>", "a<|endoftext|>b <|endoftext", None]
    plain = Tokenizer.from_file(tokenizer_path())
    got = [x.tolist() for x in TokenEncoder(tokenizer_path()).encode(pa.array(texts))]
    assert got == [plain.encode(x or "", add_special_tokens=False).ids for x in texts] and len(got[0]) == 4


def test_packing_places_every_token_once(docs, no_docs, ids):
    rows = packing.pack_documents(docs, tokenizer_path(), capacity=256, end_id=2, with_ids=True).collect()
    pieces, places = defaultdict(list), defaultdict(list)
    for r in rows:
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        pieces[r.doc_id].append((r.start, r.ids))
        places[r.sequence_id].append((r.offset, r.length))
    assert {i: np.frombuffer(b"".join(x for _, x in sorted(p)), "<u4").tolist() for i, p in pieces.items()} == {
        i: [*x, 2] for i, x in ids.items()}
    for sequence in places.values():
        ends = np.cumsum([n for _, n in sorted(sequence)])
        assert [o for o, _ in sorted(sequence)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert packing.pack_documents(no_docs, tokenizer_path()).count() == 0


@pytest.mark.parametrize("times", [1, 30])
def test_plans_that_best_fit_misses(times):
    # Each histogram is made of sequences that hold all of its pieces.
    for known in ([((516, 272, 230), 300), ((279, 279, 230, 230), 100), ((272, 272, 230, 230), 50)],
                  [((512, 256, 256), 40), ((400, 312, 312), 90), ((700, 324), 200)], [((341, 341, 342), 77), ((500, 262, 262), 31)]):
        histogram = Counter()
        for own, n in known:
            for x in own:
                histogram[x] += n * times
        plan = packing.plan_sequences(dict(histogram))
        used = Counter()
        for own, n in plan:
            assert sum(own) <= 1024
            used.update({x: k * n for x, k in Counter(own).items()})
        assert used == histogram
        assert sum(n for _, n in plan) <= 1.01 * times * sum(n for _, n in known) + 1


def test_plan_uses_each_piece_and_few_sequences():
    lengths = np.random.default_rng(1).integers(1, 1025, 40_000)
    histogram = {int(k): int(n) for k, n in zip(*np.unique(lengths, return_counts=True), strict=True)}
    plan = packing.plan_sequences(histogram)
    used = Counter()
    for own, times in plan:
        assert sum(own) <= 1024
        used.update({x: n * times for x, n in Counter(own).items()})
    assert used == histogram
    assert sum(n for _, n in plan) <= 1.005 * lengths.sum() / 1024


def test_id_files_round_trip(spark, docs, no_docs, ids, tmp_path):
    id_files.write_id_files(docs, str(tmp_path / "a"), tokenizer_path())
    start = 0
    for r in sorted(id_files.read_id_files(spark, str(tmp_path / "a")).collect(), key=lambda r: (r.doc_id is not None, r.doc_id)):
        assert np.frombuffer(r.ids, "<u4").tolist() == [*ids[r.doc_id], 0]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids[r.doc_id]) + 1, zlib.crc32(r.ids))
        start += r.n_tokens
    id_files.write_id_files(no_docs, str(tmp_path / "b"), tokenizer_path())
    assert id_files.read_id_files(spark, str(tmp_path / "b")).count() == 0


def test_code_lengths_are_limited_and_complete():
    lengths = id_files.code_lengths(np.array([0, *(int(1.7 ** i) for i in range(40))]), most_bits=8)
    assert lengths[0] == 0 and lengths.max() <= 8 and sum(2.0 ** -x for x in lengths[1:]) == 1


def test_similar_documents_equal_brute_force(docs, no_docs, texts):
    sets = [(i, shingles(t)) for i, t in texts if i is not None]
    parent = {i: i for i, _ in sets}

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_documents(docs).collect() if r.doc_id is not None}
    assert got == {i: (len(s), root(i)) for i, s in sets}
    assert shingle_join.similar_documents(no_docs).count() == 0


def test_model_scores_equal_plain_counts(docs, no_docs, texts):
    def grams(w):
        return Counter(tuple(w[i:i + n]) for n in (1, 2, 3) for i in range(len(w) - n + 1))

    own = {i: grams(words(t)) for i, t in texts}
    total, n_words = sum(own.values(), Counter()), sum(len(words(t)) for _, t in texts)
    got = {r.doc_id: r for r in lm_scores.lm_scores(docs).collect()}
    for i, text in texts:
        w, score = words(text), 0.0
        for k in range(len(w)):
            for n in range(min(k, 2), -1, -1):
                gram = tuple(w[k - n:k + 1])
                if count := total[gram] - own[i][gram]:
                    score += math.log(count / (total[gram[:-1]] - own[i][gram[:-1]] if n else n_words - len(w)))
                    break
                score += math.log(0.4) if n else math.log(1 / (n_words - len(w) + 1))
        assert got[i].n_words == len(w) and got[i].log_score == pytest.approx(score)
    assert lm_scores.lm_scores(no_docs).count() == 0


def test_repeated_passage_goes_and_the_rest_stays(spark, no_docs):
    passage = ". ".join(" ".join(f"w{i}x{k}" for k in range(9)) for i in range(7)) + "."
    rows = [(1, f"First own line.\n{passage}\nLast."), (2, f"Other start. {passage} Other end."), (3, passage), (4, "short\nshort\nshort"),
            (5, None), (None, passage), (6, "")]
    got = {r.doc_id: r for r in line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].text == rows[0][1] and got[4].text == rows[3][1] and got[None].text == passage
    assert got[2].text == "Other start. Other end." and got[2].removed_words == 63
    assert got[3].text == "" and got[5].text is None and got[6].text == ""
    assert line_dedup.without_repeated_lines(no_docs).count() == 0


def _without_repeats(rows, min_words=50):
    """Every run of whole lines that holds enough words and occurs earlier goes. Lines end at line breaks."""
    lines, seen, kept = {i: t.splitlines(keepends=True) for i, t in rows}, set(), {}
    for i in sorted(lines):
        own, gone = lines[i], set()
        for begin in range(len(own)):
            for end in range(begin + 1, len(own) + 1):
                if len(" ".join(own[begin:end]).split()) >= min_words:
                    run = tuple(own[begin:end])
                    if run in seen:
                        gone.update(range(begin, end))
                    seen.add(run)
        kept[i] = "".join(x for k, x in enumerate(own) if k not in gone)
    return kept


def test_repeats_are_found_wherever_they_first_occur(spark):
    rng = random.Random(11)
    line = lambda n: " ".join(f"v{rng.randrange(10 ** 6)}" for _ in range(n)) + "\n"
    common, blocks = [line(24) for _ in range(3)], [[line(rng.randint(3, 24)) for _ in range(8)] for _ in range(6)]
    rows = [(i, line(9) + x + line(9)) for i, x in enumerate(common)]
    for i in range(3, 60):
        own = [line(12)]
        for _ in range(rng.randint(1, 4)):
            block = list(rng.choice(blocks))
            block.insert(rng.randrange(8), rng.choice(common))
            block[rng.randrange(9)] = rng.choice([line(5), "\n", rng.choice(common)])
            own += block
        rows.append((i, "".join(own)))
    rows += [(60, line(10) * 6), (61, "".join([line(49), "end\n"]) * 2)]
    got = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == _without_repeats(rows)


def test_leaks_equal_brute_force(spark, docs, no_docs, texts):
    source = dict(texts)
    items = [(i, " ".join(source[i].split()[3:40])) for i in (0, 5, 8, 20)] + [(90, None), (91, ""), (92, "two words"), (None, "x"), (93, "nowhere at all to be found here")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = {(d, i) for d, t in texts for i, q in items if None not in (d, i) and shingles(q)
                and len(shingles(q) & shingles(t)) >= 0.75 * len(shingles(q))}
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks.benchmark_leaks(docs, benchmark).collect()} == expected
    assert benchmark_leaks.benchmark_leaks(docs, benchmark.limit(0)).count() == 0
    assert benchmark_leaks.benchmark_leaks(no_docs, benchmark).count() == 0


def test_leaks_of_very_short_items(spark):
    rng = random.Random(4)
    some = lambda n: " ".join(f"v{rng.randrange(10 ** 6)}" for _ in range(n))
    items = [(i, some(5)) for i in range(1000)]
    docs = spark.createDataFrame([(i, f"{x} {some(30)}") for i, x in items], "doc_id long, text string")
    found = benchmark_leaks.benchmark_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert found.where("doc_id = item_id").count() == found.count() == len(items)


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((60, 32))
    rows = np.concatenate([base, base[:20] + 0.12 * rng.standard_normal((20, 32)), np.repeat(base[:1], 30, axis=0)])
    data = [(i, x.tolist()) for i, x in enumerate(rows)] + [(900, None), (901, [0.0] * 32), (902, [float("nan")] * 32), (903, [None] * 32), (904, [])]
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    vectors = spark.createDataFrame(data, "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in vector_dups.near_duplicate_vectors(vectors).collect()}
    assert sum(got[i].n_links for i in range(len(rows))) >= 0.98 * links.sum()
    assert all(got[i].n_links <= n for i, n in enumerate(links)) and got[109].component_id == 0 and not got[109].kept
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(900, 905))
    assert vector_dups.near_duplicate_vectors(vectors.limit(0)).count() == 0


def test_swapped_terms_do_not_change_the_score(spark, no_docs):
    # Made-up labelled sentences in which abuse always names one group.
    rows = [(i, f"you {'awful muslims' if i % 2 else ''} number{i}", i % 2) for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    classifier = toxicity.train(df.select("doc_id", "text"), df.select("doc_id", "toxic"))
    probe = spark.createDataFrame([(1, "awful"), (2, "hello muslims"), (3, "hello people"), (4, None), (5, "")], "doc_id long, text string")
    got = {r.doc_id: r.score for r in toxicity.toxicity_scores(probe, classifier).collect()}
    assert got[1] > 0.5 > got[2] and abs(got[2] - got[3]) < 0.1 and got[4] == got[5]
    assert toxicity.toxicity_scores(no_docs, toxicity.train(no_docs, df.select("doc_id", "toxic"))).count() == 0


def test_languages_from_all_evidence(spark):
    text = {"en": "the weather was good and they went with the others", "de": "das wetter war gut und sie gingen mit den anderen",
            "fr": "le temps était beau et ils sont partis avec les autres", "es": "el tiempo era bueno y ellos fueron con los otros"}
    rows = [(i, text[x], x, f"https://{x}.example.org/{x}/{i}", f"{x}.example.org") for i, x in enumerate([*text] * 30)]
    rows += [(500, "ok", None, "https://a.example.org/de/x", "de.example.org"), (501, None, "en", None, None), (502, "123 !", None, None, None),
             (503, text["fr"], "en", None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, declared string, address string, host string")
    got = {r.doc_id: r for r in language.identify(df, ("doc_id",)).collect()}
    assert all(got[i].language == r[2] and got[i].accepted for i, r in enumerate(rows[:120]))
    assert got[500].language == "de" and got[503].language == "fr"
    assert not got[501].accepted and not got[502].accepted
    assert language.identify(df.limit(0), ("doc_id",)).count() == 0


# Made-up sentences in several languages.
SENTENCES = {
    "en": "the committee met on tuesday to discuss the new rules for transport in the city and most members agreed that they should not change before the next year",
    "de": "der ausschuss traf sich am dienstag um die neuen regeln für den verkehr in der stadt zu besprechen und die meisten mitglieder waren sich einig dass sie bleiben",
    "fr": "le comité est réuni mardi pour discuter des nouvelles règles du transport dans la ville et la plupart des membres ont convenu de ne pas les changer avant un an",
    "fi": "valiokunta kokoontui tiistaina keskustelemaan kaupungin liikenteen uusista säännöistä ja useimmat jäsenet olivat sitä mieltä ettei niitä muuteta ennen ensi vuotta"}


def language_rows(declared, undeclared):
    rng = random.Random(1)

    def text(x):
        own = SENTENCES[x].split()
        return " ".join(rng.choice(own) for _ in range(40))

    rows = [(i, text(x), x, None, "h") for i, x in enumerate([*declared] * 40)]
    rows += [(1000 + i, text(x), None, None, "h") for i, x in enumerate([*undeclared] * 5)]
    return rows + [(2000 + i, " ".join("".join(rng.choice("qxzjkvwpbf") for _ in range(6)) for _ in range(40)), None, None, "h") for i in range(5)]


def test_languages_are_those_of_the_data(spark):
    schema = "doc_id long, text string, declared string, address string, host string"
    rows = language_rows(("en", "de", "fi"), ("en", "de", "fi", "fr"))
    got = {r.doc_id: r for r in language.identify(spark.createDataFrame(rows + rows[:1], schema), ("doc_id",)).collect()}
    for i, _, declared, *_ in rows:
        if i < 1000:
            assert (got[i].language, got[i].accepted) == (declared, True)
        elif i < 2000 and i % 4 != 3:
            assert (got[i].language, got[i].accepted) == (("en", "de", "fi")[i % 4], True)
        else:  # French is declared nowhere, and the rest are random letters.
            assert (got[i].language, got[i].accepted) == (None, False)
    # Nothing tells what a language looks like.
    none = language.identify(spark.createDataFrame(language_rows((), ("de", "fr")), schema), ("doc_id",)).collect()
    assert len(none) == 15 and not any(r.accepted or r.language for r in none)


def test_licences(spark):
    rows = [(1, "Text.\nLicensed under the Apache License, Version 2.0."), (2, "A heading\nAll rights reserved.\nmore"), (3, None), (4, ""),
            (5, " ".join(licences.RULES[11][1])), (6, licences.RULES[11][1][0]), (7, "This program is free software: you can redistribute")]
    got = {r.doc_id: r.licences for r in licences.licence_scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ["Apache-2.0"], 2: ["all-rights-reserved"], 3: [], 4: [], 5: ["BSD-2-Clause"], 6: [], 7: []}


def test_licences_in_any_layout(spark):
    notice = dict(licences.RULES)["GPL-2.0-or-later"][0]
    wrapped = "\n".join(re.findall(r".{1,60}(?: |$)", notice))
    mit = licences.RULES[4][1][0].replace("conditions: ", "conditions:\n\n")
    rows = [(1, f"Copyright\n\n{mit}\n\nTHE SOFTWARE IS PROVIDED"), (2, f"Title\n\n{wrapped}\n".replace("\n", "\r\n")),
            (3, f"{wrapped}\nAll rights reserved\nSomebody"), (4, "/*\n * Somebody\n *\n * " + wrapped.replace("\n", "\n * ") + "\n */"),
            (5, f"All rights reserved\n{wrapped}"), (6, "Not all rights reserved. All rights reserved by us."), (7, ". \n" * 100_000)]
    got = {r.doc_id: r.licences for r in licences.licence_scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    gpl = ["GPL-2.0-or-later"]
    assert got == {1: ["MIT"], 2: gpl, 3: [*gpl, "all-rights-reserved"], 4: gpl, 5: [*gpl, "all-rights-reserved"], 6: [], 7: []}


def test_every_licence_has_its_own_name(spark):
    rows = [(i, "\n\n".join(f"{k}. {x}" for k, x in enumerate(sentences, 1)).replace("<owner>", "Some Company Inc."))
            for i, (_, sentences) in enumerate(licences.RULES)]
    both = dict(licences.RULES)
    rows.append((900, "\n".join([*both["BSD-3-Clause"], "Another part:", *both["BSD-2-Clause"]])))
    rows.append((901, "\n".join(both["BSD-3-Clause"] * 2)))
    got = {r.doc_id: r.licences for r in licences.licence_scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: [name] for i, (name, _) in enumerate(licences.RULES)} | {900: ["BSD-2-Clause", "BSD-3-Clause"], 901: ["BSD-3-Clause"]}
    assert {"BSD-3-Clause", "LGPL-2.1-or-later", "LGPL-3.0-or-later", "AGPL-3.0-or-later", "MPL-2.0", "ISC", "CC0-1.0", "Unlicense"} <= set(both)


def test_jobs_read_whole_tables(spark, small):
    from panelwright.llm import jobs

    assert jobs.document_languages(spark, small).where("doc_id is not null").count() == spark.read.parquet(os.path.join(small, "documents.parquet")).count()
