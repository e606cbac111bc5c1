"""Joining sales to a lookup with a size-checked broadcast.

Sales are large and skewed by street; a lookup of streets is small in practice but
grows with the data. The lookup's rows are counted first (a cheap job over a small
table). Under the bound it is broadcast, so the sales are never shuffled and a hot
street costs nothing extra. Over the bound the sales' hot keys are found first: only
their lookup rows are broadcast, and only the other sales are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resalekit.session import shared_dir

# Largest lookup, in rows, that is broadcast to every executor. At about 100 bytes
# per street row this keeps a broadcast near 100 MB.
MAX_BROADCAST_ROWS = 1_000_000


def checked_broadcast(lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, materialize: bool = False) -> DataFrame:
    """``broadcast(lookup)`` if it has at most ``max_rows`` rows, else the lookup as is.

    With ``materialize`` the lookup is first checkpointed to the shared checkpoint
    folder: a lookup derived from a large table (per-group winners, per-file
    headers) is then computed once, counted from the checkpoint and broadcast from
    it, instead of being computed again for the count and for the join.
    """
    if materialize:
        shared_dir(lookup.sparkSession)
        lookup = lookup.checkpoint(eager=True)
    n = lookup.count()
    return F.broadcast(lookup) if n <= max_rows else lookup


def join_hot_keys(facts: DataFrame, lookup: DataFrame, key: str, lookup_key: str, how: str = "left") -> DataFrame:
    """Join a large lookup without gathering the facts of one busy key in one task.

    A key is hot if it has more facts than an even share of the shuffle partitions, so there
    are fewer hot keys than partitions. Facts with a hot key stay where they are and meet
    their broadcast lookup rows; the others are shuffled. Facts without a key match nothing
    and are treated alike. ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    shared_dir(facts.sparkSession)
    matches = F.col(key) == F.col(lookup_key)
    counts = facts.groupBy(F.col(key).alias("_hot")).count().checkpoint()
    parts = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = counts.agg(F.sum("count")).first()[0] or 0
    hot = counts.where(F.col("count") > total / parts).select("_hot")
    if hot.isEmpty():
        return facts.join(lookup, matches, how)
    is_hot = F.col(key).eqNullSafe(F.col("_hot"))
    hot_rows = lookup.join(F.broadcast(hot), F.col(lookup_key) == F.col("_hot"), "left_semi")
    stay = facts.join(F.broadcast(hot), is_hot, "left_semi").join(checked_broadcast(hot_rows), matches, how)
    return stay.unionByName(facts.join(F.broadcast(hot), is_hot, "left_anti").join(lookup, matches, how))


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | list[str] | tuple[str, str] | Column,
    how: str = "left",
    max_rows: int = MAX_BROADCAST_ROWS,
    materialize: bool = False,
) -> DataFrame:
    """Join ``facts`` to ``lookup``, broadcasting the lookup when its size allows.

    ``on`` may be a pair of column names, one of each side. A lookup that is too large is
    then joined by ``join_hot_keys``.
    """
    if not isinstance(on, tuple):
        return facts.join(checked_broadcast(lookup, max_rows, materialize), on, how)
    if materialize:
        shared_dir(lookup.sparkSession)
        lookup = lookup.checkpoint()
    if lookup.count() > max_rows:
        return join_hot_keys(facts, lookup, *on, how)
    return facts.join(F.broadcast(lookup), F.col(on[0]) == F.col(on[1]), how)
