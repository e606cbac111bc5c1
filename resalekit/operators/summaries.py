"""Grouped summaries with an exact lower median, built for skewed groups.

A lower median (the value at position ceil(n/2) of the ascending non-NULL values)
is not a mergeable aggregate, so a plain ``groupBy`` would have to gather every
value of a group into one task. With one street or town holding a large share of
all sales that task would hold a large share of the data. Instead:

1. Pre-aggregate on (group keys, value). Map-side partial aggregation collapses
   repeated values before the shuffle, and the shuffle hashes on the value too, so
   a hot group is spread over many reducers. Every additive measure (row count,
   sums and counts for means) is carried along in the same pass.
2. One window per group over the distinct values, ordered by value, gives the
   running count of non-NULL values; the row where it first reaches ceil(n/2) is
   the median. Group totals come from the same window operator with an unbounded
   frame. The window holds one row per distinct value of a group, not one per sale,
   and spills to disk if it must.

Measures are given as ``Measure`` specs. ``mean`` is a double mean; ``exact_mean``
sums decimals so a true tie rounds the same way whatever the summation order.
The result has one row per group; NULL key values form their own groups.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from resalekit.session import new_run_dir

# Decimal type used for exact means: wide enough for prices and areas, exact for
# any value with up to six decimal places.
EXACT_DECIMAL = "decimal(24,6)"

# Rows that one task groups when most of them differ in their keys or their value.
ROWS_PER_TASK = 1_000_000

# Column names of partial rows: the median value and the row count.
VALUE = "_median_value"
ROWS = "_rows"
_VALUE = VALUE
_ROWS = ROWS


@dataclass(frozen=True)
class Measure:
    """One additive group measure.

    kind: ``mean`` (double), ``exact_mean`` (decimal, exact), ``count`` (non-NULL
    values), ``sum`` (double sum), ``min`` or ``max``.
    """

    name: str
    kind: str
    expr: Column


def _partial_exprs(i: int, m: Measure) -> list[Column]:
    if m.kind == "mean":
        return [F.sum(m.expr.cast("double")).alias(f"_s{i}"), F.count(m.expr).alias(f"_c{i}")]
    if m.kind == "exact_mean":
        dec = m.expr.try_cast(EXACT_DECIMAL)
        return [
            F.sum(dec).alias(f"_s{i}"),
            F.count(dec).alias(f"_c{i}"),
            F.sum(m.expr.cast("double")).alias(f"_d{i}"),
            F.count(m.expr).alias(f"_n{i}"),
        ]
    if m.kind == "count":
        return [F.count(m.expr).alias(f"_c{i}")]
    if m.kind == "sum":
        return [F.sum(m.expr).alias(f"_s{i}")]
    if m.kind == "min":
        return [F.min(m.expr).alias(f"_m{i}")]
    if m.kind == "max":
        return [F.max(m.expr).alias(f"_m{i}")]
    raise ValueError(f"unknown measure kind {m.kind!r}")


def _exact_quotient(total: Column, count: Column) -> Column:
    """``total / count`` cut after six places, with a seventh that marks a remainder.

    Rounding that to up to five places gives what rounding the exact quotient gives: a
    value just under a tie stays under it.
    """
    units = (total * 1_000_000).cast("decimal(38,0)")
    by = count.cast("decimal(19,0)")
    rest = units % by
    whole = ((units - rest) / by).cast("decimal(28,0)")
    marked = (whole * 10 + F.signum(rest).cast("int")).cast("decimal(29,0)")
    return marked * F.lit(Decimal("0.0000001"))


def _final_expr(i: int, m: Measure, total) -> Column:
    """Combine partial columns into the measure; ``total`` maps a column to its group total."""
    if m.kind == "mean":
        return F.try_divide(total(f"_s{i}", "sum"), total(f"_c{i}", "sum")).alias(m.name)
    if m.kind == "exact_mean":
        s = total(f"_s{i}", "sum")
        c = total(f"_c{i}", "sum")
        rough = F.try_divide(total(f"_d{i}", "sum"), total(f"_n{i}", "sum")).try_cast("decimal(38,7)")
        # A value outside the decimal range has no exact sum: that group gets its double mean.
        return F.when(total(f"_n{i}", "sum") > c, rough).when(c > 0, _exact_quotient(s, c)).alias(m.name)
    if m.kind == "count":
        return total(f"_c{i}", "sum").alias(m.name)
    if m.kind == "sum":
        return total(f"_s{i}", "sum").alias(m.name)
    if m.kind == "min":
        return total(f"_m{i}", "min").alias(m.name)
    if m.kind == "max":
        return total(f"_m{i}", "max").alias(m.name)
    raise ValueError(m.kind)


def tasks_for(df: DataFrame) -> int:
    """How many tasks group the rows of ``df`` with about ``ROWS_PER_TASK`` each, at least the session's number."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // ROWS_PER_TASK))


def _dealt(df: DataFrame, tasks: int, *columns: str | Column) -> DataFrame:
    """Rows with equal ``columns`` in one of ``tasks`` tasks; the session's number of tasks may still shrink to fit."""
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *columns) if tasks > usual else df.repartition(*columns)


def partial_groups(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Measure] = (),
    median_of: Column | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Stage 1: one row per (keys, median value) with every measure's partial columns.

    Partial rows are mergeable: ``merge_partials`` combines partials computed on
    different batches of rows into the partials of their union.

    Where few rows share keys and value, combining them before the shuffle saves nothing, and a
    task would hold nearly every row of its split. With ``tasks`` (see ``tasks_for``) rows are
    therefore dealt to that many tasks first and combined there.
    """
    partials = [F.count(F.lit(1)).alias(_ROWS)]
    for i, m in enumerate(measures):
        partials.extend(_partial_exprs(i, m))
    value = median_of if median_of is not None else F.lit(None).cast("double")
    if tasks is not None:
        df = _dealt(df, tasks, *keys, value)
    return df.groupBy(*keys, value.alias(_VALUE)).agg(*partials)


def merge_partials(
    partials: DataFrame, keys: Sequence[str], measures: Sequence[Measure] = (), tasks: int | None = None
) -> DataFrame:
    """Combine partial rows with equal (keys, value) by summing counts and sums; ``tasks`` as in ``partial_groups``."""
    if tasks is not None:
        partials = _dealt(partials, tasks, *keys, _VALUE)
    combine = [F.sum(_ROWS).alias(_ROWS)]
    for i, m in enumerate(measures):
        for col in _partial_names(i, m):
            fn = F.min if (m.kind == "min") else F.max if (m.kind == "max") else F.sum
            combine.append(fn(col).alias(col))
    return partials.groupBy(*keys, _VALUE).agg(*combine)


def _partial_names(i: int, m: Measure) -> list[str]:
    if m.kind == "exact_mean":
        return [f"_s{i}", f"_c{i}", f"_d{i}", f"_n{i}"]
    if m.kind == "mean":
        return [f"_s{i}", f"_c{i}"]
    if m.kind == "count":
        return [f"_c{i}"]
    if m.kind == "sum":
        return [f"_s{i}"]
    return [f"_m{i}"]


def narrow_values(
    partials: DataFrame, keys: Sequence[str], measures: Sequence[Measure] = (), max_values: int = 100_000, buckets: int = 4096
) -> DataFrame:
    """Partial rows with the same medians and measures, and at most ``max_values`` values a group.

    The values of a group that has more are counted in equal ranges. The range with the median
    is known from the counts; lower values are moved to its first value and higher ones to its
    last, which leaves the median where it is, and equal rows are combined. That is repeated
    until few values are left. Only the groups with too many values are broadcast, so there
    is one for every ``max_values`` rows at most.
    """
    spark = partials.sparkSession
    folder, keys = new_run_dir(spark, "medians"), list(keys)

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    partials = written(partials, "0")
    n = F.when(F.col(_VALUE).isNotNull(), F.col(_ROWS)).otherwise(0)
    for turn in itertools.count(1):
        sizes = (
            partials.groupBy(*[F.col(k).alias(f"_of_{k}") for k in keys])
            .agg(F.count(_VALUE).alias("_values"), F.min(_VALUE).alias("_low"), F.max(_VALUE).alias("_high"), F.sum(n).alias("_all"))
            .where(F.col("_values") > max_values)
        )
        large = written(sizes, f"large-{turn}")
        if large.isEmpty():
            return partials

        def same(df: DataFrame, how: str) -> DataFrame:
            match = F.lit(True)
            for k in keys:
                match = match & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
            return partials.join(F.broadcast(df), match, how)

        # Halves keep the difference of two very large values finite.
        width = F.col("_high") / 2 - F.col("_low") / 2
        bucket = F.least(F.floor((F.col(_VALUE) / 2 - F.col("_low") / 2) / width * buckets), F.lit(buckets - 1))
        of = [f"_of_{k}" for k in keys]
        counts = (
            same(large, "inner")
            .where(F.col(_VALUE).isNotNull())
            .groupBy(*of, "_all", bucket.alias("_bucket"))
            .agg(F.sum(_ROWS).alias("_n"), F.min(_VALUE).alias("_first"), F.max(_VALUE).alias("_last"))
        )
        running = F.sum("_n").over(Window.partitionBy(*of).orderBy("_bucket"))
        target = F.floor((F.col("_all") + 1) / 2)
        middle = counts.withColumn("_cum", running).where((F.col("_cum") >= target) & (F.col("_cum") - F.col("_n") < target))
        value = F.when(F.col("_first").isNull() | F.col(_VALUE).isNull(), F.col(_VALUE)).otherwise(
            F.greatest(F.least(_VALUE, "_last"), "_first")
        )
        moved = same(middle.select(*of, "_first", "_last"), "left").withColumn(_VALUE, value).drop(*of, "_first", "_last")
        partials = written(merge_partials(moved, keys, measures), str(turn))


def finish_groups(
    partials: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Measure] = (),
    with_median: bool = True,
    median_name: str = "median",
    count_name: str = "transaction_count",
    tasks: int | None = None,
) -> DataFrame:
    """Stage 2: per group, the lower median over the distinct values and the measure totals."""
    keys = list(keys)
    if tasks is not None:
        partials = _dealt(partials, tasks, *keys)
    by_value = partials.withColumn(
        "_n", F.when(F.col(_VALUE).isNotNull(), F.col(_ROWS)).otherwise(F.lit(0).cast("bigint"))
    )
    # Running count over distinct values plus group totals, both frames in one
    # window operator (same partitioning and order).
    ordered = Window.partitionBy(*keys).orderBy(F.col(_VALUE).asc_nulls_last())
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def total(col: str, how: str) -> Column:
        fn = {"sum": F.sum, "min": F.min, "max": F.max}[how]
        return fn(col).over(whole)

    with_totals = by_value.select(
        *keys,
        F.col(_VALUE),
        F.col("_n"),
        F.sum("_n").over(running).alias("_cum"),
        F.sum("_n").over(whole).alias("_total_n"),
        F.row_number().over(ordered).alias("_pos"),
        total(_ROWS, "sum").alias(count_name),
        *[_final_expr(i, m, total) for i, m in enumerate(measures)],
    )
    # The row where the running count first reaches ceil(n/2); a group without
    # values keeps its first row, whose value is NULL.
    target = F.floor((F.col("_total_n") + 1) / 2)
    picked = with_totals.where(
        ((F.col("_total_n") == 0) & (F.col("_pos") == 1))
        | ((F.col("_total_n") > 0) & (F.col("_cum") >= target) & ((F.col("_cum") - F.col("_n")) < target))
    )
    cols = [*keys, F.col(count_name)]
    if with_median:
        cols.append(F.col(_VALUE).cast("double").alias(median_name))
    return picked.select(*cols, *[F.col(m.name) for m in measures])


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Measure] = (),
    median_of: Column | None = None,
    median_name: str = "median",
    count_name: str = "transaction_count",
    many_values: bool = False,
) -> DataFrame:
    """One row per group of ``keys``: row count, optional lower median, measures.

    Set ``many_values`` if most values of ``median_of`` differ, so that a large group's
    median is found without a task that holds the whole group.

    Columns: keys, ``count_name`` (rows, NULL measures included), ``median_name``
    (unrounded lower median of the non-NULL values of ``median_of``; NULL when
    there are none), then each measure unrounded.
    """
    keys = list(keys)
    if median_of is None:
        partials = [F.count(F.lit(1)).alias(_ROWS)]
        for i, m in enumerate(measures):
            partials.extend(_partial_exprs(i, m))
        grouped = df.groupBy(*keys).agg(*partials)

        def direct(col: str, how: str) -> Column:
            return F.col(col)

        return grouped.select(
            *keys,
            F.col(_ROWS).alias(count_name),
            *[_final_expr(i, m, direct) for i, m in enumerate(measures)],
        )
    partials = partial_groups(df, keys, measures, median_of)
    if many_values:
        partials = narrow_values(partials, keys, measures)
    return finish_groups(partials, keys, measures, True, median_name, count_name)
