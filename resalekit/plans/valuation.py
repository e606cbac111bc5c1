"""Comparing like with like: comparable sales and a quality-adjusted price index."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from resalekit.operators.nearby_sums import nearby_sums
from resalekit.plans.marts import staged_sales

# Length of a period in which comparables are looked up together, in times of how far they
# reach back. Of each period, one such part is copied to the next period.
PERIODS_OF_MONTHS = 5

COMPARABLE_COLUMNS = [
    "month",
    "town",
    "flat_type",
    "block",
    "street_name",
    "storey_range",
    "floor_area_sqm",
    "resale_price",
    "comparable_count",
    "expected_price",
]


def _priced() -> Column:
    return (F.col("resale_price") > 0) & (F.col("floor_area_sqm") > 0)


def with_comparables(staged: DataFrame, months: int = 12, area_band: int = 5) -> DataFrame:
    """Each sale with the number of its comparables and the price that they suggest.

    Comparables are earlier sales of the same street and flat type, 1 to ``months`` months
    before, whose floor area differs by at most ``area_band``. Sales are first added up by
    street, type, month and area. These few cells are dealt out by street, type and period,
    and only those of a period's last months are copied, to the next period. So no pairs of
    sales are formed, little more than the cells is shuffled, and a busy street is spread.
    """
    keys = ["street_name", "flat_type", "month", "floor_area_sqm"]
    sales = staged.where(_priced() & F.col("street_name").isNotNull() & F.col("flat_type").isNotNull())
    cells = sales.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("resale_price") / F.col("floor_area_sqm")).alias("_total")
    )
    month, length = F.year("month") * 12 + F.month("month"), PERIODS_OF_MONTHS * max(months, 1)
    period = F.floor(month / length)
    group = ["street_name", "flat_type", "_period"]
    served = cells.select(
        *keys,
        month.cast("bigint").alias("_month"),
        F.col("floor_area_sqm").alias("_value"),
        "_n",
        "_total",
        F.explode(F.sequence(period, F.floor((month + months) / length))).alias("_period"),
    )
    dealt = served.repartition(*group).sortWithinPartitions(*group)
    found = dealt.mapInArrow(nearby_sums(group, months, area_band), dealt.schema).where(F.col("_period") == period)
    expected = F.try_divide(F.col("_total"), F.col("_n")) * F.col("floor_area_sqm")
    return sales.join(found.select(*keys, "_n", "_total"), keys).select(
        *COMPARABLE_COLUMNS[:-2], F.col("_n").alias("comparable_count"), expected.alias("expected_price")
    )


def comparable_sales(spark: SparkSession, tables_dir: str, months: int = 12, area_band: int = 5) -> DataFrame:
    """Value every sale by earlier sales of similar flats on the same street."""
    return with_comparables(staged_sales(spark, tables_dir), months, area_band)


def quarter_effects(links: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Least-squares effect of each quarter against the first; NaN where nothing links the two.

    ``links`` and ``sums`` are the normal equations after the groups' own effects are
    eliminated.
    """
    linked = np.zeros(len(sums), bool)
    linked[:1] = True
    while True:
        grown = linked | (links[linked] != 0).any(axis=0)
        if (grown == linked).all():
            break
        linked = grown
    effects = np.full(len(sums), np.nan)
    effects[:1] = 0.0
    rest = np.flatnonzero(linked)[1:]
    if len(rest):
        effects[rest] = np.linalg.solve(links[np.ix_(rest, rest)], sums[rest])
    return effects


def price_index(staged: DataFrame) -> DataFrame:
    """Quarterly index from a regression of log price per area on market segment and quarter.

    A segment is a town and flat type. Spark adds the sales up by segment and quarter and
    builds the normal equations from these cells; what reaches the driver has one row per
    pair of quarters, however many sales there are. The first quarter has 100; a quarter
    that no chain of shared segments links to it has NULL.
    """
    sales = staged.where(_priced() & F.col("town").isNotNull() & F.col("flat_type").isNotNull())
    rate = F.ln(F.col("resale_price") / F.col("floor_area_sqm"))
    cells = sales.groupBy("town", "flat_type", F.trunc("month", "quarter").alias("quarter")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(rate).alias("total")
    )
    segment = Window.partitionBy("town", "flat_type")
    mean = F.sum("total").over(segment) / F.sum("n").over(segment)
    cells = cells.select("*", F.sum("n").over(segment).alias("size"), (F.col("total") - F.col("n") * mean).alias("excess"))
    others = cells.select("town", "flat_type", F.col("quarter").alias("other"), F.col("n").alias("other_n"))
    shared = (
        cells.join(others, ["town", "flat_type"])
        .groupBy("quarter", "other")
        .agg(F.sum(F.col("n") * F.col("other_n") / F.col("size")).alias("weight"))
        .toPandas()
    )
    per_quarter = cells.groupBy("quarter").agg(F.sum("n").alias("n"), F.sum("excess").alias("excess")).orderBy("quarter").toPandas()
    place = {quarter: i for i, quarter in enumerate(per_quarter["quarter"])}
    links = np.diag(per_quarter["n"].to_numpy(float))
    links[shared["quarter"].map(place).to_numpy(int), shared["other"].map(place).to_numpy(int)] -= shared["weight"].to_numpy(float)
    index = 100 * np.exp(quarter_effects(links, per_quarter["excess"].to_numpy(float)))
    rows = [
        (quarter, int(n), None if np.isnan(value) else float(value))
        for quarter, n, value in zip(per_quarter["quarter"], per_quarter["n"], index)
    ]
    return staged.sparkSession.createDataFrame(rows, "quarter date, transaction_count bigint, price_index double")


def quality_adjusted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One quarterly price index that a shift between towns or flat types doesn't move."""
    return price_index(staged_sales(spark, tables_dir))
