"""Staging once per run: write the typed sales and locations and publish the views."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from resalekit.operators.staging import stage_locations as stage_locations_frame
from resalekit.operators.staging import stage_transactions as stage_transactions_frame
from resalekit.sources.sinks import table_location

STAGED_SALES_VIEW = "stage_transactions"
STAGED_LOCATIONS_VIEW = "stage_locations"


def materialize_staging(
    spark: SparkSession, raw: DataFrame, lookup: DataFrame, warehouse: str
) -> tuple[DataFrame, DataFrame]:
    """Stage both inputs once, write them under the warehouse and publish the views.

    Every mart and check of the run then reads typed Parquet instead of parsing
    the raw text again. Each run writes to a folder of its own and the views move there
    at the end, so a bad month stops the job while the views and tables published before
    can still be read.
    """
    version = table_location(warehouse, f"_staging/{uuid.uuid4().hex[:12]}")
    staged_path, locations_path = f"{version}/stage_transactions", f"{version}/stage_locations"
    stage_transactions_frame(raw).write.parquet(staged_path)
    stage_locations_frame(lookup).write.parquet(locations_path)
    staged = spark.read.parquet(staged_path)
    locations = spark.read.parquet(locations_path)
    staged.createOrReplaceTempView(STAGED_SALES_VIEW)
    locations.createOrReplaceTempView(STAGED_LOCATIONS_VIEW)
    return staged, locations
