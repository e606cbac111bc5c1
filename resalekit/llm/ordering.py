"""Number rows in a global order without a task that sees all of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from resalekit.session import new_run_dir


def number_in_order(rows: DataFrame, *order: str | Column) -> DataFrame:
    """``rows`` with ``number``: 0, 1, 2, ... in the order of the columns ``order``.

    Rows are sorted by ranges and written once. A row's number is its place in its range
    plus the rows of all ranges before it; only one count per range is combined. Rows that
    tie are numbered in any order, which stays the same in the result. An empty table gives
    an empty result.
    """
    path = f"{new_run_dir(rows.sparkSession, 'numbered')}/rows"
    # The upper bits of such an id name the task, the lower ones the row's place in it.
    rows.orderBy(*order).withColumn("place", F.monotonically_increasing_id()).write.parquet(path)
    placed = rows.sparkSession.read.parquet(path).withColumn("range", F.shiftright("place", 33))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("range").count().select("range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = F.col("place").bitwiseAND((1 << 33) - 1)
    return placed.join(F.broadcast(starts), "range").withColumn("number", within + F.col("before")).drop("range", "place", "before")
