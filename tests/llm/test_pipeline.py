"""All stages of the corpus pipeline on small documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_take_effect_one_after_another(spark, scratch):
    """Made-up documents: unlike ones, exact and near copies, a shared passage, and junk."""
    rng = random.Random(2)

    def words(n):
        return " ".join(f"w{rng.randrange(10**5)}" for _ in range(n))

    docs = [(i, words(150)) for i in range(40)]
    docs += [(100 + i, docs[i][1].replace(" ", "  ")) for i in range(10)]
    docs += [(200 + i, f"{docs[i][1]} and more") for i in range(10, 20)]
    passage = words(80)
    docs += [(300 + i, f"{words(90)} {passage} {words(90)}") for i in range(5)]
    docs += [(400, "too short"), (401, None), (402, "$$$ " * 200)]
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in docs]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    table.write.parquet(f"{scratch}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    # Of exact copies the longest text stays, of near copies the first one.
    assert {r.doc_id for r in packed} == {*range(10, 40), *range(100, 110), *range(300, 305)}
    tokens = {r.doc_id: r.n_tokens for r in packed}
    assert all(tokens[i] < tokens[300] - 100 for i in range(301, 305))
