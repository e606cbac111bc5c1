"""Publish the staged views and the summary tables where other sessions can query them.

A lasting view can't be made from a DataFrame, so the staging rules stand here as Spark SQL
too; the tests compare both. A summary is written to a folder of its own for each run,
and its table moves there when all of them are written. Readers therefore always find whole
tables, also after a run that failed.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from resalekit.functions.parse import DECIMAL_PATTERN, INTEGER_PATTERN, MONTH_FORMAT
from resalekit.functions.text import UNICODE_WHITESPACE
from resalekit.plans.marts import affordability_index_frame, monthly_summary_frame, quarterly_trends_frame
from resalekit.schemas import STATUS_OK
from resalekit.sources.sinks import table_location, warehouse_or_new
from resalekit.sources.tables import RAW_SALES, STREET_LOOKUP, table_path

DATABASE = "resale_market"
_WHITE = "".join(f"\\u{ord(c):04x}" for c in UNICODE_WHITESPACE)


def _trim(column: str) -> str:
    return f"btrim({column}, '{_WHITE}')"


def _decimal(column: str) -> str:
    value = f"try_cast({_trim(column)} AS DOUBLE)"
    return f"CASE WHEN {_trim(column)} RLIKE r'{DECIMAL_PATTERN}' AND abs({value}) <> double('Infinity') THEN {value} END"


STAGE_TRANSACTIONS_VIEW = f"""
SELECT coalesce(try_to_date(month, '{MONTH_FORMAT}'), CAST(raise_error(concat('invalid sale month: ', month)) AS DATE)) AS month,
       upper({_trim("town")}) AS town,
       upper({_trim("flat_type")}) AS flat_type,
       {_trim("block")} AS block,
       upper({_trim("street_name")}) AS street_name,
       {_trim("storey_range")} AS storey_range,
       {_decimal("floor_area_sqm")} AS floor_area_sqm,
       upper({_trim("flat_model")}) AS flat_model,
       CASE WHEN {_trim("lease_commence_date")} RLIKE r'{INTEGER_PATTERN}'
            THEN try_cast({_trim("lease_commence_date")} AS BIGINT) END AS lease_commence_date,
       {_trim("remaining_lease")} AS remaining_lease,
       {_decimal("resale_price")} AS resale_price,
       ingested_at
FROM {{source}}
WHERE month IS NOT NULL AND resale_price IS NOT NULL
"""

STAGE_LOCATIONS_VIEW = f"""
SELECT upper({_trim("street_name")}) AS street_name, latitude, longitude, geocode_status, geocoded_at
FROM {{source}}
WHERE geocode_status = '{STATUS_OK}'
"""


def publish_view(spark: SparkSession, name: str, query: str, path: str) -> None:
    """Create or replace a view over the Parquet files at ``path``, which it reads anew for each query."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query.format(source=f'parquet.`{path}`')}")


def publish_table(spark: SparkSession, name: str, path: str) -> None:
    """Let the table ``name`` read the Parquet files at ``path`` from now on."""
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path, source="parquet")


def publish_catalog(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date | str | None = None,
    database: str = DATABASE,
    warehouse: str | None = None,
) -> DataFrame:
    """Publish two views and three tables in ``database`` and return their data dictionary.

    The views follow the raw tables; the tables change with a run. One row per column:
    ``relation``, ``relation_type``, ``position``, ``column_name``, ``data_type`` and the
    relation's ``row_count``.
    """
    if not re.fullmatch(r"\w+", database):
        raise ValueError(f"not a database name: {database!r}")
    wh = warehouse_or_new(spark, warehouse)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{table_location(wh, database)}'")
    publish_view(spark, f"{database}.stage_transactions", STAGE_TRANSACTIONS_VIEW, table_path(tables_dir, RAW_SALES))
    publish_view(spark, f"{database}.stage_locations", STAGE_LOCATIONS_VIEW, table_path(tables_dir, STREET_LOOKUP))
    staged, locations = (spark.table(f"{database}.{v}") for v in ("stage_transactions", "stage_locations"))
    summaries = {
        "monthly_summary": monthly_summary_frame(staged, locations),
        "affordability_index": affordability_index_frame(staged, as_of),
        "quarterly_trends": quarterly_trends_frame(staged),
    }
    version = table_location(wh, f"{database}_tables/{uuid.uuid4().hex[:12]}")
    for name, summary in summaries.items():
        summary.write.parquet(f"{version}/{name}")
    for name in summaries:
        publish_table(spark, f"{database}.{name}", f"{version}/{name}")
    rows = []
    for name in ("stage_transactions", "stage_locations", *summaries):
        relation = spark.table(f"{database}.{name}")
        kind, count = "table" if name in summaries else "view", relation.count()
        rows += [(name, kind, at, f.name, f.dataType.simpleString(), count) for at, f in enumerate(relation.schema, 1)]
    return spark.createDataFrame(
        rows, "relation string, relation_type string, position int, column_name string, data_type string, row_count bigint"
    )
