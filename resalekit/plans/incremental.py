"""The scheduled incremental run over successive full exports of the source.

An export adds its new records and new streets as parts of two tables. The summaries are
kept up to date from there: only months that gained sales, or whose streets gained a
location, are summarised again. Each month also keeps its counts per price, which add up to
the medians of quarters and of the trailing window without reading sales.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resalekit.operators.geocode import distinct_street_keys, resolve_keys
from resalekit.operators.joins import join_lookup
from resalekit.operators.rows import multiset_excess
from resalekit.operators.staging import stage_locations, stage_transactions
from resalekit.operators.summaries import finish_groups, merge_partials, partial_groups
from resalekit.plans import marts
from resalekit.plans.exports import log_load, pending_loads
from resalekit.schemas import LOOKUP_COLUMNS, LOOKUP_SCHEMA, RAW_COLUMNS, RAW_SALES_SCHEMA, SOURCE_COLUMNS
from resalekit.sources import tables
from resalekit.sources.sinks import overwrite_table, table_location, warehouse_or_new, write_part

SALES = "sales_dedup"
LOOKUP = "street_lookup"
PRICE_COUNTS = "price_counts"
MONTHLY_SCHEMA = (
    "month date, town string, flat_type string, transaction_count bigint, avg_resale_price double, median_resale_price double, "
    "avg_price_per_sqm double, avg_floor_area_sqm double, latitude double, longitude double"
)


def _parts(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """A table that is written in parts, with the part's load as ``load_us``."""
    schema = RAW_SALES_SCHEMA if name == SALES else LOOKUP_SCHEMA
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
    return spark.read.schema(f"{columns}, load_us bigint").parquet(table_location(warehouse, name))


def new_records(export: DataFrame, kept: DataFrame, load: int) -> DataFrame:
    """Records of ``export`` that ``kept`` lacks, as often as it has too few copies.

    Hashes are counted first, so whole records are only compared where their counts differ.
    """
    marks = [F.xxhash64(*SOURCE_COLUMNS).alias("_a"), F.hash(*SOURCE_COLUMNS).alias("_b")]
    asked = export.groupBy(*marks).agg(F.count(F.lit(1)).alias("_asked"))
    held = kept.groupBy(*marks).agg(F.count(F.lit(1)).alias("_held"))
    short = asked.join(held, ["_a", "_b"], "left").where(F.col("_asked") > F.coalesce("_held", F.lit(0))).select("_a", "_b")
    both = export.select(*SOURCE_COLUMNS, F.lit(True).alias("_new")).unionByName(kept.select(*SOURCE_COLUMNS, F.lit(False).alias("_new")))
    differing = both.select("*", *marks).join(short, ["_a", "_b"], "left_semi")
    return multiset_excess(differing, SOURCE_COLUMNS, F.col("_new"), F.timestamp_micros(F.lit(load)), "ingested_at")


def apply_export(export: DataFrame, load: int, responses: DataFrame, warehouse: str) -> None:
    """Add an export's new records, then its new streets, to the tables under ``warehouse``.

    ``load`` is the export's time in microseconds. What an export adds depends only on
    earlier exports, so applying it again after a stop gives the same parts.
    """
    spark = export.sparkSession
    kept = _parts(spark, warehouse, SALES).where(F.col("load_us") < load)
    write_part(new_records(export, kept, load), table_location(warehouse, SALES), load)
    known = _parts(spark, warehouse, LOOKUP).where(F.col("load_us") < load).select(F.col("street_name").alias("_known"))
    keys = join_lookup(distinct_street_keys(export), known, ("street_name", "_known"), "left_anti")
    run_ts = dt.datetime.fromtimestamp(load / 1_000_000, dt.timezone.utc)
    write_part(resolve_keys(keys, responses, run_ts), table_location(warehouse, LOOKUP), load)


def touched_months(spark: SparkSession, load: int, warehouse: str) -> list[str]:
    """Months, as in the raw sales, whose summary an export changes.

    Another spelling of a known street adds a location that counts in all of its months.
    """
    sales, lookup = _parts(spark, warehouse, SALES), _parts(spark, warehouse, LOOKUP)
    added = stage_locations(lookup.where(F.col("load_us") == load).select(*LOOKUP_COLUMNS)).select(F.col("street_name").alias("_added"))
    staged = stage_transactions(sales.where(F.col("load_us") < load).select(*RAW_COLUMNS)).select("month", "street_name")
    moved = join_lookup(staged, added.where("_added is not null").distinct(), ("street_name", "_added"), "left_semi").select("month")
    fresh = stage_transactions(sales.where(F.col("load_us") == load).select(*RAW_COLUMNS)).select("month")
    # At most one row for each month since the first sale.
    return sorted(r["month"].strftime("%Y-%m") for r in fresh.unionByName(moved).distinct().collect())


def _write_periods(df: DataFrame, path: str, period: str) -> None:
    """Replace the periods that ``df`` holds in a table with a folder for each."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(period).parquet(path)


def refresh_summaries(spark: SparkSession, load: int, warehouse: str, as_of: dt.date | str | None) -> None:
    """Bring the three summaries up to date with an export that was applied."""
    months = touched_months(spark, load, warehouse)
    sales = _parts(spark, warehouse, SALES).where((F.col("load_us") <= load) & F.col("month").isin(months))
    lookup = _parts(spark, warehouse, LOOKUP).where(F.col("load_us") <= load)
    staged, locations = stage_transactions(sales.select(*RAW_COLUMNS)), stage_locations(lookup.select(*LOOKUP_COLUMNS))
    monthly_path, counts_path = table_location(warehouse, "monthly_summary"), table_location(warehouse, PRICE_COUNTS)
    _write_periods(marts.monthly_summary_frame(staged, locations), monthly_path, "month")

    measures = marts.price_area_measures()
    _write_periods(partial_groups(staged, marts.MONTHLY_KEYS, measures, F.col("resale_price")), counts_path, "month")
    if not months:
        return
    counts = spark.read.parquet(counts_path)

    def summed(of: DataFrame, keys: list[str]) -> DataFrame:
        return finish_groups(merge_partials(of, keys, measures), keys, measures, True, "_median")

    quarters = {dt.date(int(m[:4]), (int(m[5:]) - 1) // 3 * 3 + 1, 1) for m in months}
    by_quarter = counts.withColumn("quarter", F.trunc("month", "quarter")).where(F.col("quarter").isin(list(quarters)))
    levels_path = table_location(warehouse, "quarterly_levels")
    _write_periods(marts.quarterly_levels(summed(by_quarter, ["quarter", "town", "flat_type"])), levels_path, "quarter")
    # A changed quarter also changes the next one's comparison; this table is as small as its result.
    overwrite_table(spark, marts.quarterly_changes(spark.read.parquet(levels_path)), "quarterly_trends", warehouse)

    keys = ["town", "flat_type"]
    recent = marts.price_area_columns(summed(counts.where(F.col("month") >= marts.window_start(as_of)), keys), keys)
    overwrite_table(spark, marts.affordability_columns(recent), "affordability_index", warehouse)


def incremental_refresh(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None, warehouse: str | None = None
) -> DataFrame:
    """Apply every export not yet applied, oldest first, and bring the summaries up to date.

    An export adds the records, counted with their copies, that were not kept before, and
    the streets that the lookup lacks. The table ``applied_exports`` records each finished
    export, so a rerun goes on after it. Returns the monthly summary.
    """
    wh = warehouse_or_new(spark, warehouse)
    exports = tables.read_table(spark, tables_dir, "resale_exports", RAW_COLUMNS)
    responses, log_path = tables.geocode_responses(spark, tables_dir), table_location(wh, "applied_exports")
    loads = pending_loads(exports, log_path)
    if spark.read.schema("load_us bigint").parquet(log_path).isEmpty():
        # The first run starts the lookup table with the streets known so far.
        write_part(tables.street_lookup(spark, tables_dir), table_location(wh, LOOKUP), 0)
        write_part(spark.createDataFrame([], RAW_SALES_SCHEMA), table_location(wh, SALES), 0)
        _write_periods(spark.createDataFrame([], MONTHLY_SCHEMA), table_location(wh, "monthly_summary"), "month")
    for load in loads:
        export = exports.where(F.col("ingested_at") == F.timestamp_micros(F.lit(load)))
        apply_export(export, load, responses, wh)
        refresh_summaries(spark, load, wh, as_of)
        log_load(spark, load, log_path)
    return spark.read.schema(MONTHLY_SCHEMA).parquet(table_location(wh, "monthly_summary")).select(*marts.MONTHLY_COLUMNS)
