"""Median prices of any slice of the market, from stored summaries that can be combined.

Each month, town and flat type has one quantile sketch of its prices. Sketches merge, so
the median of any choice of towns, flat types and months is read from the few summaries
it covers, and the sales aren't read again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resalekit.plans.marts import staged_sales
from resalekit.sources.sinks import overwrite_table

# A sketch holds up to so many prices exactly; beyond that a rank is off by less than
# 0.3% of the prices, with 99% confidence.
SKETCH_SIZE = 2000


def price_sketches(staged: DataFrame) -> DataFrame:
    """``n`` and ``prices``, a quantile sketch, per month, town and flat type.

    Sales without a price, town or flat type are left out.
    """
    usable = staged.where("town is not null and flat_type is not null and resale_price is not null")
    return usable.groupBy("month", "town", "flat_type").agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("resale_price", SKETCH_SIZE).alias("prices")
    )


def _median(sketches: DataFrame) -> DataFrame:
    median = F.kll_sketch_get_quantile_double("_merged", F.lit(0.5))
    return sketches.withColumn("approx_median_price", median).drop("_merged")


def _combined() -> list:
    return [F.sum("n").alias("transaction_count"), F.kll_merge_agg_double("prices", SKETCH_SIZE).alias("_merged")]


def every_slice(sketches: DataFrame) -> DataFrame:
    """Count and median of every slice that fixes year, town or flat type, or leaves them open (NULL)."""
    by_year = sketches.withColumn("year", F.year("month"))
    return _median(by_year.cube("year", "town", "flat_type").agg(*_combined()))


def slice_median(
    sketches: DataFrame,
    towns: Sequence[str] | None = None,
    flat_types: Sequence[str] | None = None,
    first: dt.date | str | None = None,
    last: dt.date | str | None = None,
) -> DataFrame:
    """One row: count and median over lists of towns and flat types and a range of months, ends included.

    What is left out isn't restricted. Without a sale the count is 0 and the median NULL.
    """
    chosen = sketches
    for column, values in (("town", towns), ("flat_type", flat_types)):
        if values is not None:
            chosen = chosen.where(F.col(column).isin(list(values)))
    if first is not None:
        chosen = chosen.where(F.col("month") >= F.lit(str(first)).cast("date"))
    if last is not None:
        chosen = chosen.where(F.col("month") <= F.lit(str(last)).cast("date"))
    total = F.coalesce(F.sum("n"), F.lit(0)).alias("transaction_count")
    merged = chosen.agg(total, _combined()[1])
    median = F.when(F.col("transaction_count") > 0, F.kll_sketch_get_quantile_double("_merged", F.lit(0.5)))
    return merged.select("transaction_count", median.alias("approx_median_price"))


def slice_medians(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store the price sketches and answer every slice of years, towns and flat types from them."""
    return every_slice(overwrite_table(spark, price_sketches(staged_sales(spark, tables_dir)), "price_sketches", warehouse))
