"""Importance resampling against a plain sort of all scores."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np

from resalekit.llm import resampling


def plain_resample(docs, target):
    def buckets(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return [zlib.crc32(w.encode()) % 10_000 for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)]

    s = Counter(b for _, text in docs for b in buckets(text))
    t = Counter(b for text in target for b in buckets(text))
    n, m = s.total() + 10_000, t.total() + 10_000
    out = []
    for doc_id, text in docs:
        found = buckets(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * n / ((s[b] + 1) * m))) for b in found]
        weight = sum(gains) // len(found) if found else 0
        h = int(sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        out.append((doc_id, len(found), weight, None if doc_id is None else score))
    able = sorted((-r[3], r[0]) for r in out if r[1] >= 20 and r[0] is not None)
    drawn = able[: 10 * len(able) // 100]
    return out, [d for _, d in drawn]


def test_draw_agrees_with_a_plain_sort(spark):
    rng = random.Random(4)
    words = [f"W{i}" for i in range(200)] + ["Größe", "中文", "a-b", "x" * 60, "{z}"]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([3, 19, 20, 80])))) for i in range(900)]
    docs += [(1000, None), (1001, ""), (1002, "é" * 50_000), (1003, "-- ~"), (None, " ".join(words)), (5, docs[5][1]), (5, docs[6][1])]
    target = [" ".join(rng.choices(words[:30], k=50)) for _ in range(20)] + [None]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(6)
    got = resampling.resample(table, spark.createDataFrame([(t,) for t in target], "text string")).collect()
    rows, drawn = plain_resample(docs, target)
    assert Counter(tuple(r[:4]) for r in got) == Counter(rows)
    ranked = sorted((r["rank"], r["doc_id"]) for r in got if r["rank"] is not None)
    assert ranked == list(enumerate(drawn, 1))


def test_cutoff_is_exact_at_every_size(spark):
    rng = np.random.default_rng(2)
    # Made-up keys with many ties.
    rows = [(int(a), int(b), i) for i, (a, b) in enumerate(rng.integers(0, 12, (3_000, 2)))]
    keys = spark.createDataFrame(rows, "minus_score long, doc_id long, row long").repartition(7).cache()
    for n in (1, 2, 700, 1_500, 2_999, 3_000):
        assert resampling.cutoff_key(keys, n, last_keys=50) == sorted(rows)[n - 1]
    assert resampling.cutoff_key(keys, 0) is None


def test_no_documents(spark, no_docs):
    assert resampling.resample(no_docs, no_docs).count() == 0


def test_checksums():
    data = np.frombuffer(b"abcdefghij" * 20, np.uint8)
    starts, ends = np.array([0, 3, 5, 5, 9]), np.array([10, 4, 5, 70, 57])
    assert resampling.crc32_ranges(data, starts, ends).tolist() == [zlib.crc32(data[a:b]) for a, b in zip(starts, ends)]
