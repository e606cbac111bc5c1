"""Comparing many sets with each other in one task."""

from __future__ import annotations

import time

import numpy as np
import pytest

from resalekit.llm.near_dedup import MAX_DEPTH, MIN_DEPTH, adaptive_regions, link_sets


def all_pairs(sets: list[set], percent: int) -> list[int]:
    root = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            both = len(sets[a] & sets[b])
            if 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return root


def flat(sets: list[set]) -> tuple[np.ndarray, np.ndarray]:
    values = np.array([v for s in sets for v in sorted(s)], np.uint64)
    return values, np.cumsum([0, *map(len, sets)])


@pytest.mark.parametrize("percent", [80, 85, 100])
def test_links_equal_those_of_all_pairs(percent):
    rng = np.random.default_rng(percent)
    sets = []
    for _ in range(60):
        base = set(rng.integers(0, 300, rng.integers(1, 60)).tolist())
        for _ in range(rng.integers(1, 6)):
            sets.append(base)
            base = set(base) ^ set(rng.integers(0, 300, rng.integers(0, 5)).tolist()) or {7}
    sets = [sets[i] for i in rng.permutation(len(sets))]
    assert link_sets(*flat(sets), percent).tolist() == all_pairs(sets, percent)


def test_many_unlike_sets_take_seconds():
    """Short sets that share common values, but are alike only in pairs."""
    sets = [{1, 2, 3, *range(10 * (i // 2) + 10, 10 * (i // 2) + 17)} for i in range(100_000)]
    values, bounds = flat(sets)
    began = time.monotonic()
    root = link_sets(values, bounds, 85)
    assert time.monotonic() - began < 60
    assert root.tolist() == [i - i % 2 for i in range(100_000)]


@pytest.mark.parametrize("limit", [1, 20, 60, 10_000])
def test_regions_are_as_shallow_as_their_weight_allows(limit):
    rng = np.random.default_rng(limit)
    common = rng.choice([-1, 2, *range(MIN_DEPTH, MAX_DEPTH + 1)], 3_000, p=[0.02, 0.05, *[0.03] * 12, 0.57])
    weights = rng.integers(1, 9, len(common))
    expected, placed = set(), np.zeros(len(common), bool)
    for depth in range(MIN_DEPTH, MAX_DEPTH + 1):
        starts = [i for i in range(len(common)) if i == 0 or common[i] < depth] + [len(common)]
        for first, end in zip(starts, starts[1:]):
            fits = depth == MAX_DEPTH or weights[first:end].sum() <= limit
            if end - first > 1 and fits and not placed[first]:
                expected.add((first, end))
                placed[first:end] = True
    assert set(adaptive_regions(common, weights, limit)) == expected
