"""Small corpora for the operators' tests. All texts are made up."""

import random

import pytest

ODD = [(None, "no id"), (1001, None), (1002, ""), (1003, " \t\n "), (1004, "one"), (1005, "two words"),
       (1006, "Zwölf Boxkämpfer jagen Viktor quer über den großen Sylter Deich."), (1007, "a" * 30_000)]


def words(rng, n):
    return [rng.choice("bdfgklmnprst") + rng.choice("aeiou") + rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(n)]


@pytest.fixture(scope="session")
def texts():
    """Plain texts, exact copies, near copies and odd rows."""
    rng = random.Random(5)
    rows = []
    for i in range(60):
        own = words(rng, rng.randint(3, 400))
        rows.append((i, " ".join(own)))
        if i % 6 == 0:
            rows.append((100 + i, " ".join(own)))
        if i % 4 == 0:
            for k in range(3):
                edited = list(own)
                edited[rng.randrange(len(own))] = f"edit{k}"
                rows.append((200 + 3 * i + k, " ".join(edited)))
    return rows + ODD


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with further columns, some named like columns of the operators."""
    return spark.createDataFrame(
        [(i, t, "en", "s", 0, "x", 1) for i, t in texts],
        "doc_id long, text string, lang string, source string, n_chars long, node string, length int").repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
