"""Small documents made up for the tests: odd rows, copies, near copies and invented personal data."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, size int, kind string"
WORDS = "river stone amber cloud north lamp quiet maple orbit velvet candle harbor meadow signal copper".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def odd_rows() -> list[tuple]:
    """Rows as they go wrong: nulls, empty and very long texts, repeated rows, repeated identifiers."""
    long = prose(1, 30_000)
    texts = [None, "", " \t\n", "one", "one two", "one  two\n", "Onetwo", "one two three", "É à la \U0001f600 carte",
             long, long + " more", prose(2, 400), prose(2, 400) + " end", prose(3, 50), prose(3, 50)]
    rows = [(k, t) for k, t in enumerate(texts)] + [(3, "one"), (3, "one"), (7, "other words under one id"), (None, "no id"), (None, None)]
    return [(i, t, None if k % 7 == 3 else "en", None if k % 5 == 4 else f"s{k % 3}", len(t or ""), "x", 1, "y") for k, (i, t) in enumerate(rows)]


@pytest.fixture(scope="session")
def odd(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


@pytest.fixture(scope="session")
def none(spark):
    return spark.createDataFrame([], SCHEMA)
