"""Writers: tables, the partitioned raw table and CSV snapshots.

Tables are Parquet folders under a warehouse folder. A job that writes a table
returns it read back from storage, which cuts the lineage: a lost executor later
recomputes from the written files, not from the whole plan.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from resalekit.schemas import RAW_COLUMNS
from resalekit.session import new_run_dir

log = logging.getLogger(__name__)

# Options that make Spark's CSV writer keep every value's text: no trimming, NULL
# as an empty field, the empty string as a quoted empty field ("").
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    # A file whose fields may hold line breaks is read back by one task, so files stay small.
    "maxRecordsPerFile": "500000",
}
# Reading back: an unquoted empty field is NULL and a quoted one the empty string.
# The reader's NULL marker must differ from the empty string for that, so it is
# the NUL character, which never occurs in the text.
# A quoted field may hold line breaks.
CSV_READ_OPTIONS = {**CSV_WRITE_OPTIONS, "multiLine": "true", "nullValue": "\u0000", "enforceSchema": "false"}


def warehouse_or_new(spark: SparkSession, warehouse: str | None, name: str = "warehouse") -> str:
    return warehouse.rstrip("/") if warehouse else new_run_dir(spark, name)


def table_location(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def overwrite_table(spark: SparkSession, df: DataFrame, name: str, warehouse: str | None = None) -> DataFrame:
    """Replace the table ``name`` under ``warehouse`` with ``df`` and return it read back.

    ``df`` must not read the table it replaces; ``merge_table`` handles that case.
    """
    path = table_location(warehouse_or_new(spark, warehouse), name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def write_part(df: DataFrame, path: str, load: int) -> None:
    """Write ``df`` as the part of a table that belongs to one load, replacing only that part."""
    (
        df.withColumn("load_us", F.lit(load))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("load_us")
        .parquet(path)
    )


def merge_table(spark: SparkSession, merged: DataFrame, path: str) -> DataFrame:
    """Overwrite a table with a DataFrame computed from that same table.

    The merged rows are written beside the table first, so the overwrite no longer reads
    the files it deletes. If it is interrupted, ``finish_merge`` completes it from there.
    """
    pending = _pending_merge(path)
    merged.write.mode("overwrite").parquet(pending)
    _move_rows(spark, pending, path)
    return spark.read.parquet(path)


def finish_merge(spark: SparkSession, path: str) -> None:
    """Complete a merge into the table at ``path`` that stopped while the table was overwritten."""
    pending = _pending_merge(path)
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{pending}/_SUCCESS")
    whole = marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)
    if whole and not spark.read.parquet(pending).isEmpty():
        log.warning("completing an interrupted merge into %s", path)
        _move_rows(spark, pending, path)


def _pending_merge(path: str) -> str:
    return f"{path.rstrip('/')}_merge"


def _move_rows(spark: SparkSession, source: str, target: str) -> None:
    """Overwrite the table ``target`` with the rows of ``source``, then leave ``source`` empty."""
    rows = spark.read.parquet(source)
    rows.write.mode("overwrite").parquet(target)
    spark.createDataFrame([], rows.schema).write.mode("overwrite").parquet(source)


def utc_date(ts_col) -> F.Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts_col) / F.lit(86_400_000_000)).cast("int"))


def with_ingest_date(batch: DataFrame) -> DataFrame:
    return batch.withColumn("ingest_date", utc_date(F.col("ingested_at")))


def write_raw(batch: DataFrame, raw_path: str, mode: str) -> int:
    """Write a stamped batch to the raw table partitioned by ingest date; returns rows written.

    ``mode='append'`` adds the batch (no deduplication); ``mode='overwrite'``
    replaces every partition of the table (static partition overwrite).
    """
    obs = Observation("raw_load")
    observed = with_ingest_date(batch.select(*RAW_COLUMNS)).observe(obs, F.count(F.lit(1)).alias("rows"))
    (
        observed.write.mode(mode)
        .option("partitionOverwriteMode", "static")
        .partitionBy("ingest_date")
        .parquet(raw_path)
    )
    rows = int(obs.get.get("rows", 0))
    log.info("raw table %s: %d rows written (%s)", raw_path, rows, mode)
    return rows


def read_raw(spark: SparkSession, raw_path: str) -> DataFrame:
    return spark.read.parquet(raw_path).select(*RAW_COLUMNS)


def snapshot_path(root: str, name: str, day: dt.date) -> str:
    """Dated snapshot folder: ``<root>/<name>/<yyyy-mm-dd>``."""
    return f"{root.rstrip('/')}/{name}/{day.isoformat()}"


def write_csv_snapshot(df: DataFrame, path: str) -> None:
    """Write ``df`` as header CSV files at ``path``, replacing an earlier snapshot there."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv_snapshot(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a snapshot written by ``write_csv_snapshot`` with its schema."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
