"""Shards of documents with many copies."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from resalekit.llm import sharding


def test_only_groups_larger_than_a_shard_are_split(spark):
    """Made-up texts: one has a third of all rows, many have two or three copies."""
    texts = ["hot"] * 800 + [f"pair {i}" for i in range(400) for _ in range(2)] + [f"three {i}" for i in range(100) for _ in range(3)]
    texts += [f"single {i}" for i in range(500)]
    random.Random(3).shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    shards = defaultdict(set)
    got = sharding.shard_documents(docs, 8).collect()
    for r in got:
        shards[texts[r.doc_id]].add(r.shard)
    assert sorted(Counter(r.shard for r in got).values()) == [300] * 8
    assert len(shards.pop("hot")) == 3
    assert all(len(s) == 1 for s in shards.values())


def test_groups_move_to_the_shard_of_most_neighbours_until_it_is_full(spark):
    kinds = "link long, size long, node long, near array<long>"
    groups = [(1, 5, 1, [0, 4, 1]), (2, 3, 2, [1, 2, 0]), (3, 3, 3, [0, 2, 1]), (4, 2, 4, [0, 2, 0]), (5, 9, 5, [3, 3, 3])]
    room = [4, 8, 3]
    got = {r.link: r.shard for r in sharding.settle_groups(spark.createDataFrame(groups, kinds), room).collect()}
    # The second shard takes group 1 and one of 2 and 3; no shard has room for group 5.
    assert got.pop(1) == 1
    assert 5 not in got
    assert {got[2], got[3]} in ({1, 0}, {1, 2})
    assert sum(room) == 15 - sum(g[1] for g in groups if g[0] == 1 or g[0] in got)


def test_pairs_stay_whole_where_no_single_documents_fill_the_gaps(spark):
    """Made-up texts: every document has exactly one copy."""
    texts = [f"pair {i}" for i in range(800) for _ in range(2)]
    random.Random(4).shuffle(texts)
    got = sharding.shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 8).collect()
    shards = defaultdict(set)
    for r in got:
        shards[texts[r.doc_id]].add(r.shard)
    assert sorted(Counter(r.shard for r in got).values()) == [200] * 8
    assert all(len(s) == 1 for s in shards.values())
