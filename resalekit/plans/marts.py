"""The three summary marts: monthly, trailing 24 months (affordability), quarterly.

Each ``*_frame`` function turns staged DataFrames into the mart; each job function
of (spark, tables_dir) reads the raw tables, builds the mart, overwrites the mart
table and returns it as read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from resalekit.functions import percent_change, round_exact_mean, round_half_away, round_ratio
from resalekit.operators.joins import join_lookup
from resalekit.operators.staging import stage_locations, stage_transactions
from resalekit.operators.summaries import Measure, finish_groups, partial_groups, summarize, tasks_for
from resalekit.sources import tables
from resalekit.sources.sinks import overwrite_table

MONTHLY_COLUMNS = [
    "month",
    "town",
    "flat_type",
    "transaction_count",
    "avg_resale_price",
    "median_resale_price",
    "avg_price_per_sqm",
    "avg_floor_area_sqm",
    "latitude",
    "longitude",
]
AFFORDABILITY_COLUMNS = [
    "town",
    "flat_type",
    "transaction_count",
    "avg_resale_price",
    "median_resale_price",
    "avg_floor_area_sqm",
    "avg_price_per_sqm",
    "affordability_index",
]
QUARTERLY_COLUMNS = [
    "quarter",
    "town",
    "flat_type",
    "transaction_count",
    "avg_resale_price",
    "median_resale_price",
    "prev_quarter_median",
    "qoq_change_pct",
]
TRAILING_MONTHS = 24


def price_per_sqm(sales: DataFrame):
    """Per-sale price over area; NULL when either is NULL or the area is 0."""
    return F.try_divide(sales["resale_price"], sales["floor_area_sqm"])


MONTHLY_KEYS = ["month", "town", "flat_type"]


def monthly_measures() -> list[Measure]:
    """The monthly summary's additive measures (built when a session is active)."""
    return [
        Measure("_avg_price", "exact_mean", F.col("resale_price")),
        Measure("_avg_ppsqm", "mean", F.try_divide(F.col("resale_price"), F.col("floor_area_sqm"))),
        Measure("_avg_area", "exact_mean", F.col("floor_area_sqm")),
        Measure("latitude", "mean", F.col("latitude")),
        Measure("longitude", "mean", F.col("longitude")),
    ]


def monthly_joined(staged: DataFrame, staged_locations: DataFrame) -> DataFrame:
    """Staged sales matched to staged locations on the normalised street.

    A street with several location rows yields one joined row per location, as
    the monthly summary counts joined rows; NULL streets match nothing.
    """
    locations = staged_locations.select(
        F.col("street_name").alias("_loc_street"), "latitude", "longitude"
    ).where(F.col("_loc_street").isNotNull())
    return join_lookup(
        staged.select("month", "town", "flat_type", "street_name", "floor_area_sqm", "resale_price"),
        locations,
        ("street_name", "_loc_street"),
        "left",
    )


def monthly_partials(joined: DataFrame, tasks: int | None = None) -> DataFrame:
    """Mergeable per-(month, town, flat type, price) partials of the monthly summary.

    Few sales of a month, town and flat type have the same price, so with ``tasks`` they are
    dealt to that many tasks first.
    """
    return partial_groups(joined, MONTHLY_KEYS, monthly_measures(), F.col("resale_price"), tasks)


def monthly_from_partials(partials: DataFrame, tasks: int | None = None) -> DataFrame:
    """The monthly summary from its partials: lower median, means, rounding."""
    s = finish_groups(partials, MONTHLY_KEYS, monthly_measures(), True, "_median", tasks=tasks)
    return s.select(
        "month",
        "town",
        "flat_type",
        "transaction_count",
        round_exact_mean(F.col("_avg_price"), 0).alias("avg_resale_price"),
        round_half_away(F.col("_median"), 0).alias("median_resale_price"),
        round_half_away(F.col("_avg_ppsqm"), 0).alias("avg_price_per_sqm"),
        round_exact_mean(F.col("_avg_area"), 1).alias("avg_floor_area_sqm"),
        "latitude",
        "longitude",
    )


def monthly_summary_frame(staged: DataFrame, staged_locations: DataFrame) -> DataFrame:
    """Monthly price summary per town and flat type with sale-weighted coordinates."""
    tasks = tasks_for(staged)
    return monthly_from_partials(monthly_partials(monthly_joined(staged, staged_locations), tasks), tasks)


def price_area_measures() -> list[Measure]:
    """Mean price, mean area (both exact) and mean price per m2."""
    return [
        Measure("_avg_price", "exact_mean", F.col("resale_price")),
        Measure("_avg_area", "exact_mean", F.col("floor_area_sqm")),
        Measure("_avg_ppsqm", "mean", F.try_divide(F.col("resale_price"), F.col("floor_area_sqm"))),
    ]


def price_area_columns(s: DataFrame, keys: list[str]) -> DataFrame:
    """Rounded output columns of a price-and-area summary."""
    return s.select(
        *keys,
        "transaction_count",
        round_exact_mean(F.col("_avg_price"), 0).alias("avg_resale_price"),
        round_half_away(F.col("_median"), 0).alias("median_resale_price"),
        round_exact_mean(F.col("_avg_area"), 1).alias("avg_floor_area_sqm"),
        round_half_away(F.col("_avg_ppsqm"), 0).alias("avg_price_per_sqm"),
    )


def _price_area_summary(sales: DataFrame, keys: list[str]) -> DataFrame:
    """Count, mean and lower-median price, mean area and mean price per m2, rounded."""
    s = summarize(sales, keys, price_area_measures(), median_of=F.col("resale_price"), median_name="_median")
    return price_area_columns(s, keys)


def affordability_index_expr():
    """Rounded median over rounded mean area, 0 places; NULL for a NULL or zero area."""
    return round_ratio(F.col("median_resale_price"), F.col("avg_floor_area_sqm"), 0)


def window_start(as_of: dt.date | str | None, months: int = TRAILING_MONTHS):
    """First day of ``as_of``'s month minus ``months`` months; ``as_of`` NULL means today."""
    day = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    return F.add_months(F.trunc(day, "month"), -months)


def affordability_index_frame(staged: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Per town and flat type over sales from 24 months before ``as_of``'s month on.

    The window has no upper bound, as sales dated after ``as_of`` still count.
    The index is a price per square metre, so higher means less affordable.
    """
    recent = staged.where(F.col("month") >= window_start(as_of))
    return affordability_columns(_price_area_summary(recent, ["town", "flat_type"]))


def affordability_columns(s: DataFrame) -> DataFrame:
    """Add the index to a rounded summary per town and flat type."""
    return s.select(*AFFORDABILITY_COLUMNS[:-1], affordability_index_expr().alias("affordability_index"))


def quarterly_trends_frame(staged: DataFrame) -> DataFrame:
    """Quarterly count, mean and median price, and change against the previous observed quarter.

    Quarters without sales are skipped by the comparison, so a fourth quarter may be
    compared with the second. The change uses the rounded medians.
    """
    q = staged.withColumn("quarter", F.trunc("month", "quarter"))
    s = summarize(
        q,
        ["quarter", "town", "flat_type"],
        measures=[Measure("_avg_price", "exact_mean", F.col("resale_price"))],
        median_of=F.col("resale_price"),
        median_name="_median",
    )
    return quarterly_changes(quarterly_levels(s))


def quarterly_levels(s: DataFrame) -> DataFrame:
    """Rounded count, mean and median of each quarter."""
    return s.select(
        "quarter",
        "town",
        "flat_type",
        "transaction_count",
        round_exact_mean(F.col("_avg_price"), 0).alias("avg_resale_price"),
        round_half_away(F.col("_median"), 0).alias("median_resale_price"),
    )


def quarterly_changes(levels: DataFrame) -> DataFrame:
    """Add each quarter's change against the previous one observed."""
    by_group = Window.partitionBy("town", "flat_type").orderBy("quarter")
    prev = F.lag("median_resale_price").over(by_group)
    return levels.select(
        *QUARTERLY_COLUMNS[:-2],
        prev.alias("prev_quarter_median"),
        percent_change(F.col("median_resale_price"), prev).alias("qoq_change_pct"),
    )


# Jobs over a folder of tables -------------------------------------------------


def staged_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_transactions(tables.raw_sales(spark, tables_dir))


def staged_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_locations(tables.street_lookup(spark, tables_dir))


def monthly_summary(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build the monthly summary from the raw tables and overwrite its table."""
    mart = monthly_summary_frame(staged_sales(spark, tables_dir), staged_locations(spark, tables_dir))
    return overwrite_table(spark, mart, "monthly_summary", warehouse)


def affordability_index(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None, warehouse: str | None = None
) -> DataFrame:
    """Build the affordability mart as of ``as_of`` (default today) and overwrite its table."""
    mart = affordability_index_frame(staged_sales(spark, tables_dir), as_of)
    return overwrite_table(spark, mart, "affordability_index", warehouse)


def quarterly_trends(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build the quarterly trends mart and overwrite its table."""
    mart = quarterly_trends_frame(staged_sales(spark, tables_dir))
    return overwrite_table(spark, mart, "quarterly_trends", warehouse)
