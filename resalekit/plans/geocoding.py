"""Geocoding jobs: resolve street keys, maintain the street lookup, enrich the sales.

The street lookup is a table in a warehouse folder. Jobs that change it in place
take its path; without one they start a new lookup table from the given folder's
``street_locations`` and work on that copy, never on the input folder.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from resalekit.functions import round_ratio
from resalekit.operators.geocode import classify_responses, distinct_street_keys, resolve_keys, status_counts
from resalekit.operators.joins import join_lookup
from resalekit.operators.resolver import call_resolver, replay_resolver
from resalekit.plans.loading import as_run_ts
from resalekit.plans.marts import staged_locations, staged_sales
from resalekit.schemas import LOOKUP_COLUMNS, RAW_COLUMNS, SOURCE_COLUMNS
from resalekit.session import new_run_dir
from resalekit.sources import csv_lines, tables
from resalekit.sources.sinks import (
    finish_merge,
    merge_table,
    overwrite_table,
    read_csv_snapshot,
    snapshot_path,
    table_location,
    warehouse_or_new,
    write_csv_snapshot,
)

log = logging.getLogger(__name__)

LOOKUP_TABLE = "street_lookup"


def classify_geocode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct geocoder response with its status and first-candidate coordinates."""
    return classify_responses(tables.geocode_responses(spark, tables_dir)).select(
        "street_name", "attempt", "requested_at", "geocode_status", "latitude", "longitude"
    )


def lookup_frame(spark: SparkSession, tables_dir: str, run_ts: dt.datetime) -> DataFrame:
    """One lookup row per distinct raw street string of the sales."""
    keys = distinct_street_keys(tables.raw_sales(spark, tables_dir))
    return resolve_keys(keys, tables.geocode_responses(spark, tables_dir), run_ts)


def _report_counts(lookup: DataFrame) -> None:
    row = status_counts(lookup).first()
    log.info("geocoded: %d OK, %d NOT_FOUND, %d ERROR", row.ok_count, row.not_found_count, row.error_count)


def geocode_streets(
    spark: SparkSession, tables_dir: str, run_ts: dt.datetime | str | None = None, warehouse: str | None = None
) -> DataFrame:
    """Resolve every distinct raw street once and overwrite the lookup table, failures included."""
    lookup = overwrite_table(
        spark, lookup_frame(spark, tables_dir, as_run_ts(run_ts)), LOOKUP_TABLE, warehouse_or_new(spark, warehouse)
    )
    _report_counts(lookup)
    return lookup


def geocode_with_resolver(
    spark: SparkSession,
    tables_dir: str,
    make_resolver,
    run_ts: dt.datetime | str | None = None,
    warehouse: str | None = None,
    partitions: int = 4,
    **resolver_options,
) -> DataFrame:
    """Resolve every distinct raw street by calling a live geocoder, then build the lookup.

    The answers are written as a response table first, so the service is called
    once per attempt even if a later step is recomputed; the lookup is then built
    from that table exactly as from stored answers, and overwrites the lookup table.
    """
    wh = warehouse_or_new(spark, warehouse)
    keys = distinct_street_keys(tables.raw_sales(spark, tables_dir))
    answers = overwrite_table(
        spark, call_resolver(keys, make_resolver, partitions, **resolver_options), "geocode_responses", wh
    )
    lookup = overwrite_table(spark, resolve_keys(keys, answers, as_run_ts(run_ts)), LOOKUP_TABLE, wh)
    _report_counts(lookup)
    return lookup


def geocode_resolver_run(
    spark: SparkSession, tables_dir: str, make_resolver=None, warehouse: str | None = None, **resolver_options
) -> DataFrame:
    """Ask the geocoder for every distinct raw street and append its answers to the response table.

    Without ``make_resolver`` the recorded answers in ``geocoder_answers`` stand in for the
    service. The answers are written once, so no later step calls again. Returns this
    run's rows, one per attempt.
    """
    wh = warehouse_or_new(spark, warehouse)
    keys = distinct_street_keys(tables.raw_sales(spark, tables_dir))
    if make_resolver is None:
        asked = replay_resolver(keys, tables.read_table(spark, tables_dir, "geocoder_answers"))
    else:
        asked = call_resolver(keys, make_resolver, **resolver_options)
    answers = overwrite_table(spark, asked, "answers", new_run_dir(spark, "geocoder-run"))
    answers.write.mode("append").parquet(table_location(wh, "geocode_responses"))
    return answers


def geocode_dry_run(
    spark: SparkSession, tables_dir: str, run_ts: dt.datetime | str | None = None, n: int = 10
) -> DataFrame:
    """Resolve only the ``n`` smallest distinct raw streets (code point order); writes nothing."""
    keys = distinct_street_keys(tables.raw_sales(spark, tables_dir)).orderBy("street_name").limit(n)
    return resolve_keys(keys, tables.geocode_responses(spark, tables_dir), as_run_ts(run_ts))


def geocode_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup rows per geocoding outcome, zeros included."""
    return status_counts(tables.street_lookup(spark, tables_dir))


def unmatched_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw sales, and raw sales left without coordinates when matched on the exact raw street.

    Sales are counted per street first, so the join handles one row per distinct
    street instead of one per sale.
    """
    per_street = tables.raw_sales(spark, tables_dir).groupBy("street_name").agg(F.count(F.lit(1)).alias("_n"))
    lookup = tables.street_lookup(spark, tables_dir).select(F.col("street_name").alias("_key"), "latitude")
    joined = join_lookup(per_street, lookup, ("street_name", "_key"), "left")
    return joined.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("latitude").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("unmatched_rows"),
    )


def _lookup_path(spark: SparkSession, tables_dir: str, lookup_path: str | None) -> str:
    """The lookup table to change; without one, a new table started from the folder's lookup."""
    if lookup_path:
        finish_merge(spark, lookup_path)
        return lookup_path
    path = table_location(warehouse_or_new(spark, None), LOOKUP_TABLE)
    tables.street_lookup(spark, tables_dir).write.mode("overwrite").parquet(path)
    return path


def geocode_new_streets_only(
    spark: SparkSession,
    tables_dir: str,
    run_ts: dt.datetime | str | None = None,
    lookup_path: str | None = None,
) -> DataFrame:
    """Resolve only raw streets the lookup does not hold yet and append them to it.

    Returns the appended rows. They are checkpointed before the append, so the
    result does not change when the lookup it was computed against grows.
    """
    path = _lookup_path(spark, tables_dir, lookup_path)
    known = spark.read.parquet(path).select(F.col("street_name").alias("_known"))
    keys = join_lookup(
        distinct_street_keys(tables.raw_sales(spark, tables_dir)), known, ("street_name", "_known"), "left_anti"
    )
    new_rows = resolve_keys(keys, tables.geocode_responses(spark, tables_dir), as_run_ts(run_ts)).checkpoint(eager=True)
    new_rows.write.mode("append").parquet(path)
    return new_rows


def lookup_upsert(
    spark: SparkSession,
    tables_dir: str,
    run_ts: dt.datetime | str | None = None,
    lookup_path: str | None = None,
) -> DataFrame:
    """Merge a fresh geocoding run into the lookup: new rows win, other old rows stay."""
    path = _lookup_path(spark, tables_dir, lookup_path)
    new = lookup_frame(spark, tables_dir, as_run_ts(run_ts))
    old = spark.read.parquet(path).select(*LOOKUP_COLUMNS)
    kept = join_lookup(old, new.select(F.col("street_name").alias("_new")), ("street_name", "_new"), "left_anti")
    return merge_table(spark, new.unionByName(kept), path)


def unmatched_streets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised streets of the staged sales with no staged location, with sale counts and months."""
    per_street = (
        staged_sales(spark, tables_dir)
        .where(F.col("street_name").isNotNull())
        .groupBy("street_name")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
        )
    )
    located = staged_locations(spark, tables_dir).select(F.col("street_name").alias("_loc")).where(F.col("_loc").isNotNull()).distinct()
    return join_lookup(per_street, located, ("street_name", "_loc"), "left_anti")


def lookup_coverage_by_town(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per town: staged sales, sales whose street has a staged location, and their share."""
    per_street = staged_sales(spark, tables_dir).groupBy("town", "street_name").agg(F.count(F.lit(1)).alias("_n"))
    located = (
        staged_locations(spark, tables_dir)
        .where(F.col("street_name").isNotNull())
        .select(F.col("street_name").alias("_loc"))
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    joined = join_lookup(per_street, located, ("street_name", "_loc"), "left")
    g = joined.groupBy("town").agg(
        F.sum("_n").cast("bigint").alias("transaction_count"),
        F.coalesce(F.sum(F.when(F.col("_hit"), F.col("_n"))), F.lit(0)).cast("bigint").alias("located_count"),
    )
    return g.select(
        "town",
        "transaction_count",
        "located_count",
        round_ratio(F.col("located_count"), F.col("transaction_count"), 2, factor=100, decimals=0).alias("located_pct"),
    )


def enrich_sales_csv(
    spark: SparkSession, tables_dir: str, run_ts: dt.datetime | str | None = None, warehouse: str | None = None
) -> DataFrame:
    """Geocode the raw streets, attach coordinates to every raw sale and write the enriched snapshot.

    The lookup is joined on the exact raw street text with a size-checked
    broadcast, so the sales are not shuffled. Rows left without coordinates are
    counted during the write and reported. Returns the snapshot as read back.
    """
    ts = as_run_ts(run_ts)
    wh = warehouse_or_new(spark, warehouse)
    lookup = geocode_streets(spark, tables_dir, ts, wh)
    points = lookup.select(F.col("street_name").alias("_key"), "latitude", "longitude")
    enriched = join_lookup(
        tables.raw_sales(spark, tables_dir), points, ("street_name", "_key"), "left"
    ).select(*RAW_COLUMNS, "latitude", "longitude")
    obs = Observation("enrich")
    observed = enriched.observe(obs, F.count(F.lit(1)).alias("rows"), F.count_if(F.col("latitude").isNull()).alias("unmatched"))
    path = snapshot_path(f"{wh}/snapshots", "resale_enriched", ts.date())
    write_csv_snapshot(observed, path)
    stats = obs.get
    log.info("enriched %d rows; %d without coordinates", stats.get("rows", 0), stats.get("unmatched", 0))
    return read_csv_snapshot(spark, path, enriched.schema)


def enrich_landed_files(
    spark: SparkSession,
    tables_dir: str,
    files: list[str] | None = None,
    output: str | None = None,
    run_ts: dt.datetime | str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Attach coordinates to the records of landed CSV files and write the files enriched.

    ``files`` are the paths to take, all by default. Each gets a folder below ``output``
    (a dated one by default) with its own columns in their order, then the coordinates; the
    parts of a large file follow each other by name. Only the column ``street_name`` is
    needed; files without it give no rows and are listed in the table
    ``files_without_street``. The lookup table is overwritten, failures included.
    """
    ts = as_run_ts(run_ts)
    wh = warehouse_or_new(spark, warehouse)
    lines = tables.csv_lines(spark, tables_dir)
    if files is not None:
        lines = lines.where(F.col("file_path").isin(files))
    headers = csv_lines.file_headers(lines, ["street_name"])
    skipped = overwrite_table(spark, headers.where(~F.col("accepted")).select("file_path"), "files_without_street", wh)
    records = csv_lines.records(lines, headers, accepted_only=True, own_fields=True)
    streets = resolve_keys(distinct_street_keys(records), tables.geocode_responses(spark, tables_dir), ts)
    lookup = overwrite_table(spark, streets, LOOKUP_TABLE, wh)
    points = lookup.select(F.col("street_name").alias("_key"), "latitude", "longitude")
    joined = join_lookup(records, points, ("street_name", "_key"), "left").drop("_key")
    enriched = overwrite_table(spark, joined, "enriched_records", wh)

    place = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("latitude", "longitude")]
    body = enriched.select("file_path", "line_no", F.concat_ws(",", "own_fields", *place).alias("line"))
    first = lines.where("line_no = 1").join(headers.where("accepted").select("file_path"), "file_path", "left_semi")
    first = first.select("file_path", F.col("line_no"), F.concat("line", F.lit(",latitude,longitude")).alias("line"))
    (
        first.unionByName(body)
        .repartitionByRange("file_path", "line_no")
        .sortWithinPartitions("file_path", "line_no")
        .select(F.col("file_path").alias("file"), "line")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file")
        .text(output or snapshot_path(f"{wh}/snapshots", "enriched_files", ts.date()))
    )
    log.info(
        "%d files without street_name; %d rows without coordinates",
        skipped.count(),
        enriched.where("latitude is null").count(),
    )
    return enriched.select("file_path", "line_no", *SOURCE_COLUMNS, "latitude", "longitude")


def geocode_retry_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct responses and streets per attempt number and HTTP status."""
    return (
        tables.geocode_responses(spark, tables_dir)
        .distinct()
        .groupBy("attempt", "status_code")
        .agg(F.count(F.lit(1)).alias("responses"), F.countDistinct("street_name").alias("streets"))
    )


def lookup_changes(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | str | None = None) -> DataFrame:
    """Streets in both the earlier lookup and a fresh run whose status or coordinates changed."""
    new = lookup_frame(spark, tables_dir, as_run_ts(run_ts)).select(
        "street_name",
        F.col("geocode_status").alias("new_status"),
        F.col("latitude").alias("new_latitude"),
        F.col("longitude").alias("new_longitude"),
    )
    old = tables.street_lookup(spark, tables_dir).select(
        "street_name",
        F.col("geocode_status").alias("old_status"),
        F.col("latitude").alias("old_latitude"),
        F.col("longitude").alias("old_longitude"),
    )
    both = old.join(new, "street_name", "inner")
    changed = (
        ~F.col("old_status").eqNullSafe(F.col("new_status"))
        | ~F.col("old_latitude").eqNullSafe(F.col("new_latitude"))
        | ~F.col("old_longitude").eqNullSafe(F.col("new_longitude"))
    )
    return both.where(changed).select(
        "street_name", "old_status", "new_status", "old_latitude", "new_latitude", "old_longitude", "new_longitude"
    )
