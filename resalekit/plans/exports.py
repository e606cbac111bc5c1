"""The history of the source's full exports, kept as changes of each record's copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from resalekit.schemas import RAW_COLUMNS, SOURCE_COLUMNS, SOURCE_SCHEMA
from resalekit.sources import tables
from resalekit.sources.sinks import table_location, warehouse_or_new, write_part

CHANGES = "export_changes"
CHANGE_COLUMNS = ", ".join([f"{c} string" for c in SOURCE_SCHEMA.names] + ["copies bigint", "load_us bigint"])


def pending_loads(exports: DataFrame, log_path: str) -> list[int]:
    """Times, in microseconds, of the exports that the log at ``log_path`` lacks, oldest first."""
    spark = exports.sparkSession
    # An empty part makes sure that the log can be read before anything was applied.
    spark.createDataFrame([], "load_us bigint").write.mode("append").parquet(log_path)
    applied = spark.read.schema("load_us bigint").parquet(log_path)
    loads = exports.select(F.unix_micros("ingested_at").alias("load_us")).distinct().join(applied, "load_us", "left_anti")
    # One row per export, and there is one export a month.
    return sorted(row.load_us for row in loads.collect() if row.load_us is not None)


def log_load(spark: SparkSession, load: int, log_path: str) -> None:
    spark.createDataFrame([(load,)], "load_us bigint").write.mode("append").parquet(log_path)


def record_changes(export: DataFrame, changes: DataFrame) -> DataFrame:
    """Records whose number of copies in ``export`` isn't the one that ``changes`` last noted.

    A record that is gone has 0 copies.
    """
    now = export.groupBy(*SOURCE_COLUMNS).agg(F.count(F.lit(1)).alias("now"))
    both = now.select("*", F.lit(None).cast("bigint").alias("was"), F.lit(None).cast("bigint").alias("load_us")).unionByName(
        changes.select(*SOURCE_COLUMNS, F.lit(0).cast("bigint").alias("now"), F.col("copies").alias("was"), "load_us")
    )
    state = both.groupBy(*SOURCE_COLUMNS).agg(F.sum("now").alias("copies"), F.coalesce(F.max_by("was", "load_us"), F.lit(0)).alias("was"))
    return state.where("copies <> was").drop("was")


def history(changes: DataFrame) -> DataFrame:
    """One row per record and longest run of exports with the same number of copies above 0."""
    of_record = Window.partitionBy(*SOURCE_COLUMNS).orderBy("load_us")
    dated = changes.select("*", F.lead("load_us").over(of_record).alias("until"))
    return dated.where("copies > 0").select(
        *SOURCE_COLUMNS, "copies", F.timestamp_micros("load_us").alias("valid_from"), F.timestamp_micros("until").alias("valid_to")
    )


def as_exported(versions: DataFrame, at: str) -> DataFrame:
    """The records of the export loaded at ``at``, each as often as it occurred."""
    time = F.lit(at).cast("timestamp")
    held = versions.where((F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time)))
    return held.select(*SOURCE_COLUMNS, F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")).alias("_copy")).drop("_copy")


def export_history(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Bring the kept history up to date with every export not yet applied, oldest first.

    An export adds a part with its changes to the table ``export_changes`` and is then noted
    in ``tracked_exports``. A run that stopped in between writes the same part again.
    """
    wh = warehouse_or_new(spark, warehouse)
    exports = tables.read_table(spark, tables_dir, "resale_exports", RAW_COLUMNS)
    path, log_path = table_location(wh, CHANGES), table_location(wh, "tracked_exports")
    spark.createDataFrame([], CHANGE_COLUMNS).drop("load_us").write.mode("append").parquet(f"{path}/load_us=0")
    for load in pending_loads(exports, log_path):
        export = exports.where(F.col("ingested_at") == F.timestamp_micros(F.lit(load)))
        earlier = spark.read.schema(CHANGE_COLUMNS).parquet(path).where(F.col("load_us") < load)
        write_part(record_changes(export, earlier), path, load)
        log_load(spark, load, log_path)
    return history(spark.read.schema(CHANGE_COLUMNS).parquet(path))
