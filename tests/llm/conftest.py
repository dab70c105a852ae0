"""Rows that every corpus operator must take: invented for the tests."""

import random

import pytest

WORDS = ["rain", "élan", "Stone", "river,", "7", "x", "old-town", "été", "<|im_end|>", "night.", "the", "a"]


@pytest.fixture(scope="session")
def texts():
    """Made-up texts: empty, null, very long, repeated, and sharing passages."""
    rng = random.Random(5)
    line = lambda n: " ".join(rng.choice(WORDS) + str(rng.randrange(90)) for _ in range(n))
    shared = line(40)
    some = [line(rng.randrange(1, 60)) for _ in range(60)]
    some += [f"{line(5)} {shared}\n{line(9)}" for _ in range(8)]
    some += [some[3]] * 6 + [some[5] + " end"] + ["", None, "  \n\t ", "one", "é b c", "퟿\U0001F600 \r\n\r\n  x"]
    return some + [line(30_000), shared, shared]


@pytest.fixture(scope="session")
def documents(spark, texts):
    """``texts`` as documents with a clashing extra column, one repeated row and one null id."""
    rows = [(i * 3, t, ["b", "a", None, "ü"][i % 4] if i % 7 else "b", len(t or ""), "kept") for i, t in enumerate(texts)]
    rows += [rows[10], (None, texts[4], "a", 1, "no id")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, size string").repartition(5)
