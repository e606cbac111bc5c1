"""Read the project's tables from a folder of Parquet files.

Each table is ``<folder>/<name>.parquet``; the folder may be any Hadoop path.
Columns are selected by name so extra columns never leak into a job, and Parquet
pruning and filter pushdown apply to everything downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from resalekit.schemas import LOOKUP_COLUMNS, RAW_COLUMNS

RAW_SALES = "resale_raw"
CSV_LINES = "resale_csv_lines"
GEOCODE_RESPONSES = "geocode_responses"
STREET_LOOKUP = "street_locations"

RESPONSE_COLUMNS = ["street_name", "attempt", "requested_at", "status_code", "body"]
CSV_LINE_COLUMNS = ["file_path", "line_no", "line"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def spread(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Spread a scan that would keep less than half of the cluster's cores busy.

    A table stored as a few unsplittable files would otherwise run all per-row work
    (parsing, cleaning, the map side of every aggregation) in a few tasks; a round-robin
    repartition to the default parallelism lets every core share it. Any other table is
    returned unchanged: moving all its rows costs more than the idle cores, and the tasks
    after it would grow with the table, where a split has a largest size.
    """
    try:
        target = spark.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) read the table as it is.
        return df
    return df.repartition(target) if 2 * splits < target else df


def raw_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales as appended to the raw table: 11 text columns and the load time."""
    return spread(spark, read_table(spark, tables_dir, RAW_SALES, RAW_COLUMNS))


def street_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The street lookup table written by an earlier geocoding run."""
    return read_table(spark, tables_dir, STREET_LOOKUP, LOOKUP_COLUMNS)


def geocode_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The geocoder's answers, one row per request attempt."""
    return read_table(spark, tables_dir, GEOCODE_RESPONSES, RESPONSE_COLUMNS)


def csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed CSV files, one row per physical line.

    Not spread here: the header lines are a tiny filtered read, and the parser
    spreads only the data lines.
    """
    return read_table(spark, tables_dir, CSV_LINES, CSV_LINE_COLUMNS)
