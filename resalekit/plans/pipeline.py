"""The transform step and the whole run as one Spark application.

``build_marts`` publishes the two staging views and rebuilds the three marts;
``full_refresh`` loads the landed files, geocodes the streets, builds the marts
and runs the checks. Every step overwrites its tables from deterministic inputs,
so a rerun after a stop at any step leaves the same tables. Each step reads the
previous step's written table, so lineage is cut between steps.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resalekit.operators.geocode import distinct_street_keys, resolve_keys
from resalekit.operators.staging import stage_locations as stage_locations_frame
from resalekit.operators.staging import stage_transactions as stage_transactions_frame
from resalekit.plans.loading import as_run_ts, load_raw_backfill
from resalekit.plans.marts import affordability_index_frame, monthly_summary_frame, quarterly_trends_frame
from resalekit.plans.quality import fail_if_any, report_frame
from resalekit.plans.staging import STAGED_LOCATIONS_VIEW, STAGED_SALES_VIEW, materialize_staging
from resalekit.schemas import LOOKUP_COLUMNS, RAW_COLUMNS
from resalekit.sources import tables
from resalekit.sources.sinks import overwrite_table, table_location, warehouse_or_new

log = logging.getLogger(__name__)

LOOKUP_TABLE = "street_lookup"


def stage_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the raw sales and publish them as the ``stage_transactions`` view."""
    staged = stage_transactions_frame(tables.raw_sales(spark, tables_dir))
    staged.createOrReplaceTempView(STAGED_SALES_VIEW)
    return staged


def stage_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the street lookup and publish it as the ``stage_locations`` view."""
    staged = stage_locations_frame(tables.street_lookup(spark, tables_dir))
    staged.createOrReplaceTempView(STAGED_LOCATIONS_VIEW)
    return staged


def build_marts_from(
    spark: SparkSession, raw: DataFrame, lookup: DataFrame, warehouse: str, as_of: dt.date | str | None
) -> dict[str, int]:
    """Publish the staging views and overwrite the three marts; returns row counts per relation."""
    staged, locations = materialize_staging(spark, raw, lookup, warehouse)
    built = {
        "monthly_summary": overwrite_table(spark, monthly_summary_frame(staged, locations), "monthly_summary", warehouse),
        "affordability_index": overwrite_table(
            spark, affordability_index_frame(staged, as_of), "affordability_index", warehouse
        ),
        "quarterly_trends": overwrite_table(spark, quarterly_trends_frame(staged), "quarterly_trends", warehouse),
    }
    counts = {"stage_transactions": staged.count(), "stage_locations": locations.count()}
    counts.update({name: df.count() for name, df in built.items()})
    return counts


def _counts_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def build_marts(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None, warehouse: str | None = None
) -> DataFrame:
    """The transform step over a folder's raw sales and lookup: five relations and their row counts."""
    wh = warehouse_or_new(spark, warehouse)
    counts = build_marts_from(spark, tables.raw_sales(spark, tables_dir), tables.street_lookup(spark, tables_dir), wh, as_of)
    return _counts_frame(spark, list(counts.items()), "relation string, row_count bigint")


def full_refresh(
    spark: SparkSession,
    tables_dir: str,
    run_ts: dt.datetime | str | None = None,
    as_of: dt.date | str | None = None,
    warehouse: str | None = None,
    raise_on_failure: bool = False,
) -> DataFrame:
    """Load, geocode, transform and check in one application.

    Steps: replace the raw table with the landed files stamped ``run_ts``; build
    the street lookup from the new raw table's streets and the geocoder's
    responses; build the marts from those two tables; run the 24 checks and
    write their report. Returns one row per relation with its row count and its
    number of failing checks. Failed checks do not undo any table; with
    ``raise_on_failure`` the run then ends with ``DataQualityError``.
    """
    ts = as_run_ts(run_ts)
    wh = warehouse_or_new(spark, warehouse)
    raw = load_raw_backfill(spark, tables_dir, ts, wh)
    keys = distinct_street_keys(raw)
    lookup = overwrite_table(
        spark, resolve_keys(keys, tables.geocode_responses(spark, tables_dir), ts), LOOKUP_TABLE, wh
    ).select(*LOOKUP_COLUMNS)
    counts = build_marts_from(spark, raw.select(*RAW_COLUMNS), lookup, wh, as_of)

    marts = {name: spark.read.parquet(table_location(wh, name)) for name in ("monthly_summary", "affordability_index", "quarterly_trends")}
    relations = {
        "stage_transactions": spark.table(STAGED_SALES_VIEW),
        "stage_locations": spark.table(STAGED_LOCATIONS_VIEW),
        **marts,
    }
    report = overwrite_table(spark, report_frame(relations), "quality_report", wh)
    failed = {r.relation: r.n for r in report.where(~F.col("passed")).groupBy("relation").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = [
        ("raw_sales", raw.count(), 0),
        ("street_lookup", lookup.count(), 0),
    ] + [(name, counts[name], failed.get(name, 0)) for name in relations]
    log.info("full refresh into %s: %s", wh, rows)
    if raise_on_failure:
        fail_if_any(report)
    return _counts_frame(spark, rows, "relation string, row_count bigint, checks_failed bigint")
