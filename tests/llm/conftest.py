"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

import pytest

#: The columns of documents and some that operators might use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, row string, score string, n string"


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    words = ["".join(draw.choice("aeiou") + draw.choice("lmnrst") for _ in range(draw.randint(1, 4))) for _ in range(n)]
    return " ".join(w + "." * (i % 9 == 8) for i, w in enumerate(words))


def table(spark, rows):
    """Documents from (doc_id, text) or (doc_id, text, source)."""
    full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "web", None, "k", "r", "s", "n") for r in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3)


ODD = [(None, "no id here but text"), (None, None), (1, None), (2, ""), (3, " \t\n "), (4, "one"), (5, prose(5, 40)),
       (5, prose(5, 40)), (6, prose(6, 20_000)), (7, "word " * 3000), (8, "é ü \U0001f600 <|end|> \x00 z", None)]


@pytest.fixture(scope="session")
def odd(spark):
    return table(spark, ODD)


@pytest.fixture(scope="session")
def none(spark):
    return table(spark, ODD).where("false")
