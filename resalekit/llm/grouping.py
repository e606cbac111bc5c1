"""Runs of equal keys in a sorted stream of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def key_runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of rows with equal, non-null integer ``keys``, from a stream sorted by them.

    Only one run is held at a time, and a run may span batches.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch[k].to_numpy(zero_copy_only=False) for k in keys])
        cuts = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1
        bounds = [0, *cuts.tolist(), batch.num_rows]
        if held and tuple(values[:, 0]) != last:
            yield pa.Table.from_batches(held)
            held = []
        for low, high in zip(bounds[:-1], bounds[1:]):
            held.append(batch.slice(low, high - low))
            if high < batch.num_rows:
                yield pa.Table.from_batches(held)
                held = []
        last = tuple(values[:, -1])
    if held:
        yield pa.Table.from_batches(held)
