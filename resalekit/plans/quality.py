"""Data-quality jobs: the declared checks, the report, quarantine and reconciliation."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resalekit.functions import is_valid_month, normalize_key, safe_double, safe_long
from resalekit.operators import quality as checks
from resalekit.plans.marts import (
    affordability_index_frame,
    monthly_summary_frame,
    quarterly_trends_frame,
    staged_locations,
    staged_sales,
    window_start,
)
from resalekit.schemas import ACCEPTED_FLAT_TYPES, RAW_COLUMNS
from resalekit.plans.staging import materialize_staging
from resalekit.sources import tables
from resalekit.sources.sinks import overwrite_table, warehouse_or_new

log = logging.getLogger(__name__)


class DataQualityError(RuntimeError):
    """Raised when a run is asked to fail on failed checks."""


# The declared checks, per relation.
NOT_NULL_CHECKS = {
    "stage_transactions": ["month", "town", "flat_type", "street_name", "floor_area_sqm", "resale_price"],
    "stage_locations": ["street_name", "latitude", "longitude"],
    "monthly_summary": ["month", "town", "flat_type", "transaction_count", "avg_resale_price", "median_resale_price"],
    "affordability_index": ["town", "flat_type", "affordability_index"],
    "quarterly_trends": ["quarter", "town", "flat_type", "median_resale_price"],
}
UNIQUE_CHECKS = {"stage_locations": ["street_name"]}
ACCEPTED_VALUE_CHECKS = {"stage_transactions": {"flat_type": ACCEPTED_FLAT_TYPES}}


def check_not_null(spark: SparkSession, tables_dir: str, column: str = "resale_price") -> DataFrame:
    """Staged sales rows whose ``column`` is NULL."""
    return checks.null_rows(staged_sales(spark, tables_dir), column)


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised streets that repeat among the staged locations."""
    return checks.repeated_values(staged_locations(spark, tables_dir), "street_name")


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged flat types outside the eight accepted values, with their row counts."""
    return checks.values_outside(staged_sales(spark, tables_dir), "flat_type", ACCEPTED_FLAT_TYPES)


def check_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated (month, town, flat_type) combinations of the monthly summary."""
    mart = monthly_summary_frame(staged_sales(spark, tables_dir), staged_locations(spark, tables_dir))
    return checks.repeated_keys(mart, ["month", "town", "flat_type"])


def report_frame(relations: dict[str, DataFrame]) -> DataFrame:
    """The 24 declared checks over the given relations: failures and pass flag per check."""
    parts = [
        checks.check_summary(
            df,
            name,
            not_null=NOT_NULL_CHECKS.get(name, ()),
            unique=UNIQUE_CHECKS.get(name, ()),
            accepted_values=ACCEPTED_VALUE_CHECKS.get(name),
        )
        for name, df in relations.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def relations_frames(staged: DataFrame, locations: DataFrame, as_of) -> dict[str, DataFrame]:
    return {
        "stage_transactions": staged,
        "stage_locations": locations,
        "monthly_summary": monthly_summary_frame(staged, locations),
        "affordability_index": affordability_index_frame(staged, as_of),
        "quarterly_trends": quarterly_trends_frame(staged),
    }


def fail_if_any(report: DataFrame) -> None:
    failed = report.where(~F.col("passed")).select("relation", "column_name", "check_name", "failures").collect()
    if failed:
        names = ", ".join(f"{r.relation}.{r.column_name} {r.check_name} ({r.failures})" for r in failed)
        raise DataQualityError(f"{len(failed)} data checks failed: {names}")


def quality_report(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date | str | None = None,
    warehouse: str | None = None,
    raise_on_failure: bool = False,
) -> DataFrame:
    """Run the 24 checks on the staged views and marts, write the report and return it.

    The staged sales are written once to the run's warehouse and every relation
    is computed from that copy.
    """
    wh = warehouse_or_new(spark, warehouse)
    staged, locations = materialize_staging(
        spark, tables.raw_sales(spark, tables_dir), tables.street_lookup(spark, tables_dir), wh
    )
    report = overwrite_table(spark, report_frame(relations_frames(staged, locations, as_of)), "quality_report", wh)
    failed = report.where(~F.col("passed")).count()
    log.info("quality report: %d of %d checks failed", failed, report.count())
    if raise_on_failure:
        fail_if_any(report)
    return report


def quarantine_reasons(raw: DataFrame) -> F.Column:
    """Sorted distinct reasons a raw row would be dropped, fail a check or stop staging."""
    flat = normalize_key("flat_type")
    reasons = [
        ("missing_month", F.col("month").isNull()),
        ("missing_price", F.col("resale_price").isNull()),
        ("bad_month", F.coalesce(~is_valid_month("month"), F.lit(False))),
        ("null_town", F.col("town").isNull()),
        ("null_flat_type", F.col("flat_type").isNull()),
        ("null_street_name", F.col("street_name").isNull()),
        ("bad_floor_area", safe_double("floor_area_sqm").isNull()),
        ("bad_price", F.col("resale_price").isNotNull() & safe_double("resale_price").isNull()),
        ("flat_type_not_accepted", flat.isNotNull() & ~flat.isin(ACCEPTED_FLAT_TYPES)),
    ]
    tagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in sorted(reasons)])
    return F.array_sort(F.filter(tagged, lambda x: x.isNotNull()))


def quarantine_bad_rows(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Raw rows with at least one reason, written to the quarantine table; never fails on a bad month."""
    raw = tables.raw_sales(spark, tables_dir)
    flagged = raw.select(*RAW_COLUMNS, quarantine_reasons(raw).alias("reasons")).where(F.size("reasons") > 0)
    return overwrite_table(spark, flagged, "quarantine", warehouse)


def cast_failure_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per numeric column: kept raw values present, and those staging cannot read."""
    kept = tables.raw_sales(spark, tables_dir).where(F.col("month").isNotNull() & F.col("resale_price").isNotNull())
    parsers = {"floor_area_sqm": safe_double, "lease_commence_date": safe_long, "resale_price": safe_double}
    aggs = []
    for c, parse in parsers.items():
        aggs.append(F.count(F.col(c)).alias(f"{c}_present"))
        aggs.append(F.count_if(F.col(c).isNotNull() & parse(c).isNull()).alias(f"{c}_failed"))
    counts = kept.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}_present`, `{c}_failed`" for c in parsers)
    return counts.selectExpr(f"stack({len(parsers)}, {stack}) as (column_name, present, failed)")


def mart_reconciliation(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None, warehouse: str | None = None
) -> DataFrame:
    """Summed mart counts against the staged rows feeding each mart.

    The staged sales are written once and every side reads that copy. Each side is
    a one-row aggregate tagged with the mart's name; their union is grouped by
    name, so no join is needed.
    """
    staged, locations = materialize_staging(
        spark, tables.raw_sales(spark, tables_dir), tables.street_lookup(spark, tables_dir), warehouse_or_new(spark, warehouse)
    )
    window = F.col("month") >= window_start(as_of)
    sides = [
        staged.agg(F.count(F.lit(1)).alias("s")).select(F.lit("monthly_summary").alias("summary"), "s", F.lit(0).cast("bigint").alias("m")),
        staged.agg(F.count_if(window).alias("s")).select(F.lit("affordability_index").alias("summary"), "s", F.lit(0).cast("bigint").alias("m")),
        staged.agg(F.count(F.lit(1)).alias("s")).select(F.lit("quarterly_trends").alias("summary"), "s", F.lit(0).cast("bigint").alias("m")),
    ]
    marts = {
        "monthly_summary": monthly_summary_frame(staged, locations),
        "affordability_index": affordability_index_frame(staged, as_of),
        "quarterly_trends": quarterly_trends_frame(staged),
    }
    for name, mart in marts.items():
        sides.append(
            mart.agg(F.coalesce(F.sum("transaction_count"), F.lit(0)).cast("bigint").alias("m")).select(
                F.lit(name).alias("summary"), F.lit(0).cast("bigint").alias("s"), "m"
            )
        )
    u = sides[0]
    for p in sides[1:]:
        u = u.unionByName(p)
    g = u.groupBy("summary").agg(F.sum("s").cast("bigint").alias("staged_rows"), F.sum("m").cast("bigint").alias("summed_count"))
    return g.select(
        "summary",
        "staged_rows",
        "summed_count",
        (F.col("summed_count") - F.col("staged_rows")).alias("difference"),
        (F.col("summed_count") == F.col("staged_rows")).alias("passed"),
    )
