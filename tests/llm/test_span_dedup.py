"""Repeated passages against a plain comparison of all runs."""

from __future__ import annotations

import random

import pyarrow as pa

from resalekit.llm.span_dedup import MIN_WORDS, Passages, remove_repeated_spans, strip_repeated_spans


def plain_removal(docs):
    """The words that stay, from comparing runs as lists of words."""
    places: dict[tuple, list] = {}
    for doc_id, text in docs:
        words = text.split()
        starts, stops = Passages(pa.array([text])).runs(MIN_WORDS)
        for start, stop in zip(starts.tolist(), stops.tolist()):
            places.setdefault(tuple(words[start:stop]), []).append((doc_id, start, stop))
    gone = {doc_id: set() for doc_id, _ in docs}
    for found in places.values():
        first = min(found)
        for doc_id, start, stop in found:
            if doc_id != first[0] or start >= first[2]:
                gone[doc_id].update(range(start, stop))
    return {doc_id: [w for i, w in enumerate(text.split()) if i not in gone[doc_id]] for doc_id, text in docs}


def test_all_runs_are_compared(spark):
    """Made-up texts with shared passages, repeats in one text, and one passage in most texts."""
    rng = random.Random(9)

    def words(n):
        return [f"w{rng.randrange(10**6)}" + rng.choice(["", "", "", "."]) for _ in range(n)]

    shared = [words(rng.randrange(15, 120)) for _ in range(12)]
    docs = []
    for i in range(400):
        parts = [words(rng.randrange(60))]
        for _ in range(rng.randrange(4)):
            parts += [rng.choice(shared), words(rng.randrange(30))]
        docs.append((i, " ".join(w for part in parts + [shared[0]] * (i % 3 > 0) for w in part)))
    docs += [(500, "na " * 300), (501, " ".join(shared[1] * 4))]
    rng.shuffle(docs)
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(6)
    got = remove_repeated_spans(table).select("doc.doc_id", "clean_text", "n_removed").collect()
    expected = plain_removal(docs)
    texts = dict(docs)
    assert {r.doc_id: r.clean_text.split() for r in got} == expected
    assert all(r.n_removed == len(texts[r.doc_id].split()) - len(expected[r.doc_id]) for r in got)
    assert sum(r.n_removed for r in got) > 20_000


def test_rows_that_share_an_id_keep_their_own_cuts(spark):
    """Made-up texts; two different ones have one id."""
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(1, f"Start. {passage}"), (2, f"{passage} end of it"), (2, "short one"), (2, "short one")]
    got = remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).select("clean_text").collect()
    assert sorted(len(r.clean_text.split()) for r in got)[:2] == [2, 2] and len(got) == 4


def test_texts_are_cleaned_once(spark):
    """Made-up texts; dropping what became empty needs no second pass over the texts."""
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(1, passage, "a"), (2, passage, "b"), (3, f"Own words. {passage}", "c"), (4, None, "d"), (5, "", "e")]
    kept = strip_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert {r.doc_id: r.text and r.text.strip() for r in kept.collect()} == {1: passage, 3: "Own words.", 4: None, 5: ""}
