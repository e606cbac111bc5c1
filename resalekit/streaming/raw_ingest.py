"""Continuous load of landed CSV files into the raw sales table.

Landed files are read from a folder of Parquet files of lines (file_path,
line_no, line), each landed file arriving whole in one Parquet file. A micro-batch
therefore holds whole files, so headers and records of a file are always
processed together. Each batch is parsed by header name with the batch loader,
rejected files are reported and recorded, and the records are written with
``ingested_at`` set to the time of the append. That time is recorded once for each
batch, so a replayed batch replaces its own rows.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from resalekit.plans.loading import landed_batch
from resalekit.schemas import RAW_COLUMNS
from resalekit.sources import csv_lines
from resalekit.sources.sinks import utc_date
from resalekit.streaming import batch_limit, run_until_caught_up, stream_tag

log = logging.getLogger(__name__)

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)
APPEND_TIMES = "load_batch string, appended_at timestamp"


def landed_lines_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Lines of the files landing in ``landing_dir``."""
    return (
        spark.readStream.schema(LINE_SCHEMA)
        .options(**batch_limit(files_per_batch))
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )


def landed_csv_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Lines of plain CSV files landing in ``landing_dir``: each file is read whole and numbered."""
    files = (
        spark.readStream.options(**batch_limit(files_per_batch))
        .option("recursiveFileLookup", "true")
        .text(landing_dir, wholetext=True)
        .select(F.col("_metadata.file_path").alias("file_path"), "value")
    )
    numbered = files.select("file_path", F.posexplode(F.split(F.col("value"), "\r?\n", -1)).alias("_pos", "line"))
    return numbered.select("file_path", (F.col("_pos") + 1).cast("bigint").alias("line_no"), "line")


def append_time(spark: SparkSession, path: str, batch_name: str) -> dt.datetime:
    """The batch's append time: now when first asked, the recorded time ever after."""
    recorded = spark.read.schema(APPEND_TIMES).parquet(path).where(F.col("load_batch") == batch_name)
    row = recorded.agg(F.min("appended_at").alias("at")).first()
    if row["at"] is not None:
        return row["at"]
    now = dt.datetime.now(dt.timezone.utc)
    one = spark.range(1).select(F.lit(batch_name).alias("load_batch"), F.lit(now).cast("timestamp").alias("appended_at"))
    one.write.mode("append").parquet(path)
    return now


def _overwrite_partitions(df: DataFrame, path: str, *columns: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path)


def ingest_landed_files(
    spark: SparkSession,
    landing_dir: str,
    raw_path: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    landed_as: str = "parquet",
) -> None:
    """Load every file landed so far into the raw table, exactly once each, then return.

    ``landed_as='parquet'`` reads files of (file_path, line_no, line) rows, one per
    landed file; ``landed_as='csv'`` reads the landed CSV files themselves.
    Restarting with the same ``checkpoint_dir`` resumes after the last committed
    batch; files landed since are loaded, files already loaded are not. A batch takes landed
    files by their bytes, or ``files_per_batch`` of them.
    """
    tag = stream_tag(checkpoint_dir)
    rejected_path = f"{raw_path.rstrip('/')}_rejected_files"
    times_path = f"{raw_path.rstrip('/')}_append_times"
    # The table of append times exists from the start, so every batch can read it.
    spark.createDataFrame([], APPEND_TIMES).write.mode("append").parquet(times_path)

    def load(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select("file_path", "line_no", "line").persist()
        if not lines.isEmpty():
            name = f"{tag}-{batch_id:010d}"
            records = landed_batch(lines, append_time(spark, times_path, name))
            stamped = records.select(*RAW_COLUMNS).withColumn("ingest_date", utc_date(F.col("ingested_at")))
            _overwrite_partitions(stamped.withColumn("load_batch", F.lit(name)), raw_path, "ingest_date", "load_batch")
            rejected = csv_lines.header_check(lines).where(~F.col("accepted"))
            _overwrite_partitions(rejected.withColumn("load_batch", F.lit(name)), rejected_path, "load_batch")
        lines.unpersist()

    source = landed_csv_stream if landed_as == "csv" else landed_lines_stream
    query = (
        source(spark, landing_dir, files_per_batch)
        .writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)


def read_streamed_raw(spark: SparkSession, raw_path: str) -> DataFrame:
    return spark.read.parquet(raw_path).select(*RAW_COLUMNS)
