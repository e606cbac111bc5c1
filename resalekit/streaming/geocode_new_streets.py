"""Geocode each new raw street string once, as sales stream in.

Each micro-batch takes the batch's distinct raw streets, drops those the lookup table
holds, resolves the rest from the geocoder's responses and appends them to the lookup.
A replayed batch finds what it appended before in the lookup, so no key is resolved or
appended twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resalekit.operators.geocode import attach_answers, deciding_answers, distinct_street_keys
from resalekit.operators.joins import join_lookup
from resalekit.streaming import run_until_caught_up
from resalekit.streaming.monthly_summary import raw_loads_stream


def geocode_new_streets_stream(
    spark: SparkSession,
    loads_dir: str,
    responses: DataFrame,
    lookup_path: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> None:
    """Append every new street key seen in the loads landed so far to the lookup table, then return."""
    # The responses are read and classified once, not in every batch.
    answers = deciding_answers(responses).persist()

    def resolve(batch: DataFrame, batch_id: int) -> None:
        known = spark.read.parquet(lookup_path).select(F.col("street_name").alias("_known"))
        new_keys = join_lookup(distinct_street_keys(batch), known, ("street_name", "_known"), "left_anti")
        resolved = attach_answers(new_keys, answers, dt.datetime.now(dt.timezone.utc))
        resolved.write.mode("append").parquet(lookup_path)

    query = (
        raw_loads_stream(spark, loads_dir, files_per_batch)
        .writeStream.foreachBatch(resolve)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        run_until_caught_up(query)
    finally:
        answers.unpersist()
