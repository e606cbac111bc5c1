from __future__ import annotations

import random

import pytest

WORDS = [f"w{i}" for i in range(400)]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n)).capitalize() + "."


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with nulls, copies, near copies, repeated rows and clashing column names."""
    rng = random.Random(5)
    base = [" ".join(sentence(rng, 12) for _ in range(12)) for _ in range(30)]
    rows = [(i, t) for i, t in enumerate(base)]
    rows += [(100 + i, t.replace(" ", "\n", 3) + " ") for i, t in enumerate(base[:6])]
    rows += [(200 + i, t + " Extra words here.") for i, t in enumerate(base[3:9])]
    rows += [(300 + i, base[0]) for i in range(40)]
    rows += [(400, None), (401, ""), (402, " \n\t "), (403, "One"), (404, "é" * 50_000), (405, "<|endoftext|> 中  \t x")]
    rows += [(5, base[5]), (None, base[7]), (None, "No id. " * 30), (406, "Spam$$$ " * 200)]
    kinds = "doc_id long, text string, source string, doc string, kept int, shard string, id long, measures string, count long"
    return spark.createDataFrame([(i, t, None if i == 3 else f"s{(i or 0) % 4}", "d", 1, "s", 7, "m", 9) for i, t in rows], kinds)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
