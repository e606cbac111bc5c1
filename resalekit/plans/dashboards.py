"""Dashboard datasets: projections and filters of the marts at mart grain.

Medians cannot be re-aggregated, so every dataset keeps the grain of the mart it
comes from; a front end only filters and plots them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from resalekit.plans.marts import (
    affordability_index_frame,
    monthly_summary_frame,
    quarterly_trends_frame,
    staged_locations,
    staged_sales,
)


def _monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_summary_frame(staged_sales(spark, tables_dir), staged_locations(spark, tables_dir))


def price_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median price over months per town and flat type, with the sale count."""
    return _monthly(spark, tables_dir).select("month", "town", "flat_type", "median_resale_price", "transaction_count")


def town_comparison(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Price per m2 and affordability per town and flat type, with a fixed 1-based position.

    The affordability mart has one row per town and flat type, a size set by the
    number of towns and flat types rather than by the number of sales, so the
    single ordered window that numbers the rows stays small.
    """
    mart = affordability_index_frame(staged_sales(spark, tables_dir), as_of)
    order = Window.orderBy(
        F.col("avg_price_per_sqm").asc_nulls_last(), F.col("town").asc_nulls_last(), F.col("flat_type").asc_nulls_last()
    )
    return mart.select(
        "town",
        "flat_type",
        "avg_price_per_sqm",
        "affordability_index",
        "transaction_count",
        F.row_number().over(order).cast("bigint").alias("position"),
    )


def price_map_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located monthly groups with their coordinates and median price."""
    return (
        _monthly(spark, tables_dir)
        .where(F.col("latitude").isNotNull())
        .select("month", "town", "flat_type", "latitude", "longitude", "median_resale_price", "transaction_count")
    )


def qoq_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarter-over-quarter change per town and flat type."""
    return quarterly_trends_frame(staged_sales(spark, tables_dir)).select(
        "quarter", "town", "flat_type", "median_resale_price", "prev_quarter_median", "qoq_change_pct"
    )


def slice_mart(
    spark: SparkSession,
    tables_dir: str,
    towns: Sequence[str] = ("KELVARA", "MOSSANE"),
    flat_types: Sequence[str] = ("4 ROOM", "5 ROOM"),
    date_from: dt.date | str = "2020-01-01",
    date_to: dt.date | str = "2024-12-31",
) -> DataFrame:
    """Quarterly trends filtered by town, flat type and quarter range.

    The filter is applied after the previous-quarter comparison, so the first
    quarter in range keeps its comparison with the quarter before the range.
    Catalyst cannot push these filters below the window, which is what keeps the
    comparison correct.
    """
    q = quarterly_trends_frame(staged_sales(spark, tables_dir))
    return q.where(
        F.col("town").isin(list(towns))
        & F.col("flat_type").isin(list(flat_types))
        & F.col("quarter").between(F.lit(str(date_from)).cast("date"), F.lit(str(date_to)).cast("date"))
    )
