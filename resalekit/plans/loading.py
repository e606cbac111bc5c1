"""Loading landed files into the raw sales table, and profiling that table.

The landed files are read from their one-row-per-line table, checked for the
required header names, parsed by header name, stamped with one run time, written
as a dated CSV snapshot and appended to (or replacing) the raw table, which is
partitioned by the UTC date of the load.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from resalekit.functions import normalize_key
from resalekit.operators.joins import checked_broadcast
from resalekit.operators.rows import duplicate_groups, multiset_excess
from resalekit.schemas import RAW_COLUMNS, RAW_SALES_SCHEMA, SOURCE_COLUMNS
from resalekit.sources import csv_files, csv_lines, tables
from resalekit.sources.sinks import (
    CSV_WRITE_OPTIONS,
    read_csv_snapshot,
    read_raw,
    snapshot_path,
    table_location,
    utc_date,
    warehouse_or_new,
    with_ingest_date,
    write_csv_snapshot,
    write_raw,
)

log = logging.getLogger(__name__)

RAW_TABLE = "raw_sales"


def as_run_ts(run_ts: dt.datetime | str | None) -> dt.datetime:
    """The run's timestamp as an aware UTC datetime; ``None`` means now."""
    if run_ts is None:
        return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    if isinstance(run_ts, str):
        run_ts = dt.datetime.fromisoformat(run_ts)
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=dt.timezone.utc)
    return run_ts.astimezone(dt.timezone.utc)


# Reading the landed files ----------------------------------------------------------


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every landed file, its 11 source columns taken by header name."""
    return csv_lines.records(tables.csv_lines(spark, tables_dir))


def required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: missing required columns, extra columns, and whether it is accepted."""
    return csv_lines.header_check(tables.csv_lines(spark, tables_dir))


def landed_batch(lines: DataFrame, run_ts: dt.datetime, materialize: bool = True) -> DataFrame:
    """Records of the accepted files as raw rows stamped with ``run_ts``.

    Rejected files load nothing; the other files still load. Without ``materialize``
    nothing is written, not even a checkpoint.
    """
    headers = csv_lines.file_headers(lines)
    recs = csv_lines.records(lines, headers, accepted_only=True, materialize=materialize)
    return recs.select(*SOURCE_COLUMNS, F.lit(run_ts).cast("timestamp").alias("ingested_at"))


def report_rejected(lines: DataFrame, path: str) -> int:
    """Write every rejected file with its missing columns to ``path``; returns their number."""
    csv_lines.header_check(lines).where(~F.col("accepted")).write.mode("overwrite").parquet(path)
    rejected = lines.sparkSession.read.parquet(path).count()
    if rejected:
        log.warning("%d landed files miss required columns and were not loaded; see %s", rejected, path)
    return rejected


def _load(
    spark: SparkSession, tables_dir: str, run_ts, warehouse: str | None, mode: str, lines: DataFrame | None = None
) -> tuple[str, DataFrame]:
    """Snapshot the batch and write it to the raw table; returns the warehouse and the batch."""
    run_ts = as_run_ts(run_ts)
    wh = warehouse_or_new(spark, warehouse)
    lines = tables.csv_lines(spark, tables_dir) if lines is None else lines
    batch = landed_batch(lines, run_ts)
    # The snapshot is written first and the table is loaded from it, so the raw
    # table holds exactly the text that was snapshotted.
    snap = snapshot_path(f"{wh}/snapshots", "resale", run_ts.date())
    report_rejected(lines, snapshot_path(f"{wh}/rejected_files", "resale", run_ts.date()))
    write_csv_snapshot(batch.select(*RAW_COLUMNS), snap)
    stamped = read_csv_snapshot(spark, snap, RAW_SALES_SCHEMA)
    rows = write_raw(stamped, table_location(wh, RAW_TABLE), mode)
    log.info("loaded %d rows into %s", rows, table_location(wh, RAW_TABLE))
    return wh, stamped


def load_raw_append(
    spark: SparkSession, tables_dir: str, run_ts: dt.datetime | str | None = None, warehouse: str | None = None
) -> DataFrame:
    """Default load: append the stamped batch of accepted files to the raw table.

    There is no deduplication: appending the same batch again doubles every count.
    Returns the appended batch, and only that, as read back from its snapshot.
    """
    return _load(spark, tables_dir, run_ts, warehouse, "append")[1]


def load_raw_backfill(
    spark: SparkSession, tables_dir: str, run_ts: dt.datetime | str | None = None, warehouse: str | None = None
) -> DataFrame:
    """Full reload: replace every partition of the raw table with the stamped batch."""
    wh, _ = _load(spark, tables_dir, run_ts, warehouse, "overwrite")
    return read_raw(spark, table_location(wh, RAW_TABLE))


def load_csv_files(
    spark: SparkSession,
    csv_path: str,
    run_ts: dt.datetime | str | None = None,
    warehouse: str | None = None,
    mode: str = "append",
) -> DataFrame:
    """Load landed CSV files from any Hadoop path into the raw table.

    ``mode='append'`` is the default load, ``mode='overwrite'`` the full reload;
    header checks, snapshot and stamping are those of the other loads. Returns the
    loaded batch.
    """
    return _load(spark, csv_path, run_ts, warehouse, mode, lines=csv_files.landed_lines(spark, csv_path))[1]


def load_dry_run(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | str | None = None, n: int = 5) -> DataFrame:
    """The batch's first ``n`` rows sorted by the 11 source columns (NULL first); writes nothing."""
    batch = landed_batch(tables.csv_lines(spark, tables_dir), as_run_ts(run_ts), materialize=False)
    log.info("batch columns: %s", ", ".join(f"{name} {kind}" for name, kind in batch.dtypes))
    return batch.orderBy(*[F.col(c).asc_nulls_first() for c in SOURCE_COLUMNS]).limit(n)


def snapshot_and_restore(
    spark: SparkSession, tables_dir: str, archive: str | None = None, warehouse: str | None = None
) -> DataFrame:
    """Archive every load as a CSV snapshot below ``archive`` and rebuild the raw table from there.

    A load's folder is named by its time, to the microsecond, so two loads of a day both
    stay, and a rerun replaces the same folders and no others. The files are compressed with
    gzip, as the archive keeps all loads.
    """
    wh = warehouse_or_new(spark, warehouse)
    archive = archive or table_location(wh, "archive")
    load = F.date_format(F.col("ingested_at").cast("timestamp_ntz"), "yyyy-MM-dd'T'HHmmss.SSSSSS")
    (
        tables.raw_sales(spark, tables_dir)
        .withColumn("load", load)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_WRITE_OPTIONS, compression="gzip")
        .partitionBy("load")
        .csv(archive)
    )
    rows = read_csv_snapshot(spark, archive, RAW_SALES_SCHEMA)
    write_raw(rows, table_location(wh, RAW_TABLE), "overwrite")
    return read_raw(spark, table_location(wh, RAW_TABLE))


# Profiling the raw table ---------------------------------------------------------------


def ingest_batch_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load: rows, rows without a month, month range, distinct months, repeated rows.

    Rows are first grouped on all 12 columns (identical rows collapse map-side),
    then the distinct rows are profiled per load.
    """
    raw = tables.raw_sales(spark, tables_dir)
    distinct_rows = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    g = distinct_rows.groupBy("ingested_at").agg(
        F.sum("_n").alias("row_count"),
        F.sum(F.when(F.col("month").isNull(), F.col("_n")).otherwise(0)).alias("null_month_rows"),
        F.min("month").alias("min_month"),
        F.max("month").alias("max_month"),
        F.countDistinct("month").alias("distinct_months"),
        F.count(F.lit(1)).alias("_distinct"),
    )
    return g.select(
        "ingested_at",
        F.col("row_count").cast("bigint").alias("row_count"),
        F.col("null_month_rows").cast("bigint").alias("null_month_rows"),
        "min_month",
        "max_month",
        F.col("distinct_months").cast("bigint").alias("distinct_months"),
        (F.col("row_count") - F.col("_distinct")).cast("bigint").alias("repeated_rows"),
    )


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of raw rows identical in all 12 columns that occur at least twice."""
    return duplicate_groups(tables.raw_sales(spark, tables_dir), RAW_COLUMNS)


def incremental_new_rows(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """The latest load's records not present in earlier loads, counting repeats as a multiset.

    Only earlier records whose hash occurs in the latest load are grouped with it, so the
    history isn't shuffled. The new records become the load's own partition of the
    deduplicated sales table, which a rerun replaces, and are returned as read back.
    """
    raw = tables.raw_sales(spark, tables_dir)
    latest = raw.agg(F.max("ingested_at").alias("latest")).first()["latest"]
    if latest is None:
        return spark.createDataFrame([], RAW_SALES_SCHEMA)
    stamp = F.lit(latest).cast("timestamp")
    is_new = F.col("ingested_at") == stamp
    hashed = raw.withColumn("_key", F.xxhash64(*SOURCE_COLUMNS))
    keys = checked_broadcast(hashed.where(is_new).select("_key").distinct())
    relevant = raw.where(is_new).unionByName(hashed.where(~is_new).join(keys, "_key", "left_semi").drop("_key"))
    new_rows = multiset_excess(relevant, SOURCE_COLUMNS, is_new, stamp, "ingested_at")
    path = table_location(warehouse_or_new(spark, warehouse), "sales_dedup")
    load_us = F.unix_micros("ingested_at").alias("load_us")
    (
        with_ingest_date(new_rows)
        .select("*", load_us)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ingest_date", "load_us")
        .parquet(path)
    )
    back = spark.read.parquet(path)
    return back.where((F.col("ingest_date") == utc_date(stamp)) & (F.col("load_us") == F.unix_micros(stamp))).select(
        *RAW_COLUMNS
    )


def raw_value_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw spellings behind each normalised town, flat type and street, with row counts."""
    raw = tables.raw_sales(spark, tables_dir)
    pairs = raw.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in ("town", "flat_type", "street_name")]
            )
        ).alias("_p")
    ).select("_p.column_name", "_p.raw_value")
    counts = pairs.where(F.col("raw_value").isNotNull()).groupBy("column_name", "raw_value").agg(
        F.count(F.lit(1)).alias("rows")
    )
    with_norm = counts.withColumn("normalised_value", normalize_key("raw_value"))
    variants = F.count(F.lit(1)).over(Window.partitionBy("column_name", "normalised_value"))
    return with_norm.select("column_name", "raw_value", "normalised_value", "rows", variants.alias("variants"))
