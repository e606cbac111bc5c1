"""Sums over earlier months and nearby values, within groups."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Rows that are added up together, unless one group has more.
ROWS_AT_ONCE = 250_000


def _group_numbers(rows: pa.Table, keys: list[str]) -> np.ndarray:
    """0, 1, 2... for the runs of rows with equal keys."""
    new = np.zeros(rows.num_rows, bool)
    for key in keys:
        column = rows[key]
        new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy()
    return np.cumsum(new)


def _sums(group: np.ndarray, month: np.ndarray, value: np.ndarray, n: np.ndarray, total: np.ndarray, months: int, band: int):
    """For each row ``n`` and ``total`` added up over its group's rows of the ``months`` months
    before, whose value differs by at most ``band``."""
    values, rank = np.unique(value, return_inverse=True)
    # A float's shortest text is the decimal it was read from, so the band's edges are exact.
    exact = [Decimal(repr(v)) for v in values.tolist()]
    low = np.array([bisect_left(exact, v - band) for v in exact], np.int64)
    high = np.array([bisect_right(exact, v + band) for v in exact], np.int64)
    month = month - month.min() + months
    start = (group * (month.max() + 1) + month) * len(values)
    order = np.argsort(start + rank)
    start, rank = start[order], rank[order]
    place, counted, added = start + rank, np.append(0, np.cumsum(n[order])), np.append(total[order], 0.0)
    near_n, near_total = np.zeros(len(n), np.int64), np.zeros(len(n))
    for back in range(1, months + 1):
        earlier = start - back * len(values)
        first, end = np.searchsorted(place, earlier + low[rank]), np.searchsorted(place, earlier + high[rank])
        some = end > first
        near_n += counted[end] - counted[first]
        if some.any():
            near_total[some] += np.add.reduceat(added, np.stack([first[some], end[some]], axis=1).ravel())[::2]
    back_in_place = np.argsort(order)
    return near_n[back_in_place], near_total[back_in_place]


def nearby_sums(keys: list[str], months: int, band: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` over rows that are sorted by ``keys``.

    The rows have ``_month`` (a number), ``_value``, ``_n`` and ``_total``; the last two are
    replaced by their sums over nearby rows. Only whole groups are added up, a few at a time,
    so memory is bounded by ``ROWS_AT_ONCE`` or the largest group.
    """

    def summed(rows: pa.Table, group: np.ndarray) -> Iterator[pa.RecordBatch]:
        columns = [rows[name].to_numpy() for name in ("_month", "_value", "_n", "_total")]
        n, total = _sums(group, *columns, months, band)
        rows = rows.set_column(rows.column_names.index("_n"), "_n", pa.array(n))
        yield from rows.set_column(rows.column_names.index("_total"), "_total", pa.array(total)).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n, wanted = [], 0, ROWS_AT_ONCE
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n < wanted:
                continue
            rows = pa.Table.from_batches(held).combine_chunks()
            group = _group_numbers(rows, keys)
            whole = int(np.searchsorted(group, group[-1]))
            if whole:
                yield from summed(rows[:whole], group[:whole])
            held, n = rows[whole:].to_batches(), len(rows) - whole
            # A group that is larger than that is looked at again when it has doubled.
            wanted = max(ROWS_AT_ONCE, 2 * n)
        if n:
            rows = pa.Table.from_batches(held).combine_chunks()
            yield from summed(rows, _group_numbers(rows, keys))

    return run
