"""Sums over earlier months and nearby values match adding them up pair by pair."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from resalekit.operators import nearby_sums


@pytest.mark.parametrize("at_once", [1, 40, 10_000])
def test_nearby_sums_match_pairs_however_rows_are_batched(monkeypatch, at_once):
    monkeypatch.setattr(nearby_sums, "ROWS_AT_ONCE", at_once)
    rng = np.random.default_rng(5)
    cells = sorted({(f"S{rng.integers(4)}", int(rng.integers(30)), float(rng.integers(600, 800)) / 10) for _ in range(400)})
    rows = [{"street": s, "_month": m, "_value": v, "_n": int(rng.integers(1, 4)), "_total": float(rng.integers(1, 99))} for s, m, v in cells]
    batches = pa.Table.from_pylist(rows).to_batches(max_chunksize=7)
    got = [r for batch in nearby_sums.nearby_sums(["street"], 12, 5)(iter(batches)) for r in batch.to_pylist()]
    assert len(got) == len(rows)
    for row, summed in zip(rows, got):
        near = [
            r
            for r in rows
            if r["street"] == row["street"]
            and 1 <= row["_month"] - r["_month"] <= 12
            and abs(round(10 * r["_value"]) - round(10 * row["_value"])) <= 50
        ]
        assert summed == row | {"_n": sum(r["_n"] for r in near), "_total": pytest.approx(sum(r["_total"] for r in near))}
