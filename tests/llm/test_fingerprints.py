"""Fingerprints of texts, compared with their exact shingle sets."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from resalekit.llm import fingerprints


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def alike(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def test_edits_are_seen_in_fingerprints(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(500)] + ["é", "中文"]
    docs = {i * 3: " ".join(rng.choices(words, k=rng.choice([0, 1, 4, 9, 400, 3_000]))) for i in range(120)}
    docs |= {1: None, 4: "", 7: " \n\t", 10: "é" * 60_000, 13: docs[30], 16: docs[30]}
    got = fingerprints.compare_edits(spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(5)).collect()
    ids = sorted(docs, reverse=True)
    following = dict(zip(ids, ids[1:] + ids[:1]))
    prints = defaultdict(set)
    assert sorted(r.doc_id for r in got) == sorted(docs)
    for r in got:
        text, after = docs[r.doc_id] or "", docs[following[r.doc_id]] or ""
        third = len(text) // 3
        edited = text[: len(text) - third] + after[:third]
        assert r.n_chars == len(text)
        assert r.edited_sha256 == sha256(edited.encode()).hexdigest()
        prints[text].add(r.fingerprint)
        prints[edited].add(r.edited_fingerprint)
        exact = alike(text, edited), alike(text, after)
        if len(shingles(text)) > 300:
            assert abs(r.near_edited - exact[0]) < 0.2 and abs(r.near_next - exact[1]) < 0.2
        if exact[0] in (0, 1):
            assert r.near_edited == exact[0]
    assert all(len(p) == 1 for p in prints.values())


def test_containment_and_merging(spark):
    rng = random.Random(7)
    long = " ".join(f"w{rng.randrange(10**6)}" for _ in range(20_000))
    part = " ".join(long.split()[5_000:6_000])
    rows = spark.createDataFrame([(long, part, "one two three four")], "long string, part string, other string")
    for name in rows.columns:
        rows = fingerprints.add_fingerprint(rows, name, f"{name}_marks")
    both = fingerprints.merge("part_marks", "other_marks")
    row = rows.select(
        fingerprints.containment("part_marks", "long_marks").alias("inside"),
        fingerprints.containment("long_marks", "part_marks").alias("covered"),
        fingerprints.containment("other_marks", "long_marks").alias("apart"),
        (F.size(F.array_union("long_marks", both)) == F.size(fingerprints.merge("long_marks", both))).alias("merged"),
    ).first()
    assert row.inside == 1 and row.apart == 0 and row.merged
    assert abs(row.covered - 0.05) < 0.015


def test_odd_rows(spark, odd_docs, no_docs):
    got = fingerprints.compare_edits(odd_docs)
    assert got.count() == odd_docs.count()
    assert got.where("doc_id is null and near_next is null").count() == odd_docs.where("doc_id is null").count()
    assert fingerprints.compare_edits(no_docs).count() == 0
