"""Cases that need unusual values, large groups or a second run."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from resalekit.functions import percent_change, round_exact_mean, round_ratio
from resalekit.operators.geocode import classify_responses
from resalekit.operators.summaries import Measure, summarize
from resalekit.plans import loading
from resalekit.plans.staging import materialize_staging
from resalekit.schemas import LOOKUP_COLUMNS, SOURCE_COLUMNS
from resalekit.sources.csv_lines import split_fields

RUN_TS = "2026-12-15T03:00:00.123456+00:00"


def test_long_quoted_field_is_read(spark):
    text = "x" * 200_000 + '""y, z'
    df = spark.createDataFrame([(f'a,"{text}",,b',)], "line string")
    assert df.select(split_fields(F.col("line"))).first()[0] == ["a", f'"{text}"', "", "b"]


def test_mean_just_under_a_tie_rounds_down(spark):
    # 4,000,000 values with the mean 500000.49999975.
    df = spark.range(4_000_000).select(F.when(F.col("id") < 1_999_999, 500_001.0).otherwise(500_000.0).alias("v"))
    s = summarize(df.withColumn("k", F.lit(1)), ["k"], [Measure("m", "exact_mean", F.col("v"))], median_of=F.col("v"))
    assert s.select(round_exact_mean(F.col("m"), 0)).first()[0] == 500_000.0


def test_very_large_prices_stay_in_the_mean(spark):
    df = spark.createDataFrame([(1, 500000.0), (1, 1e18)], "k int, v double")
    s = summarize(df, ["k"], [Measure("m", "exact_mean", F.col("v"))], median_of=F.col("v"))
    assert s.select(round_exact_mean(F.col("m"), 0)).first()[0] == pytest.approx(5e17)


def test_ratios_are_exact_and_don_t_overflow(spark):
    row = spark.range(1).select(
        round_ratio(F.lit(271611.0), F.lit(41.2), 0),
        percent_change(F.lit(1e11), F.lit(5e10)),
        percent_change(F.lit(1e30), F.lit(5e29)),
        round_ratio(F.lit(1.0), F.lit(0.0), 0),
    ).first()
    assert list(row) == [6593.0, 100.0, 100.0, None]


def test_text_after_an_object_is_an_error(spark):
    bodies = ["{} x", "{}", "[]", "{},{}", '{"results":[{"LATITUDE":"1.3","LONGITUDE":"103.8"}]}']
    rows = [(str(i), 1, dt.datetime(2026, 1, 1), 200, b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "street_name string, attempt int, requested_at timestamp, status_code int, body string")
    found = {r.street_name: r.geocode_status for r in classify_responses(df).collect()}
    assert [found[str(i)] for i in range(5)] == ["ERROR", "NOT_FOUND", "ERROR", "ERROR", "OK"]


def test_all_rejected_files_are_named(spark, scratch):
    lines = spark.range(101).select(
        F.format_string("f%d.csv", "id").alias("file_path"), F.lit(1).cast("long").alias("line_no"), F.lit("month,town").alias("line")
    )
    assert loading.report_rejected(lines, f"{scratch}/rejected") == 101
    assert spark.read.parquet(f"{scratch}/rejected").select("file_path").distinct().count() == 101


def test_second_append_returns_only_its_batch(spark, sf001, scratch):
    first = loading.load_raw_append(spark, sf001, RUN_TS, scratch).count()
    again = loading.load_raw_append(spark, sf001, RUN_TS, scratch)
    assert again.count() == first
    assert again.select("ingested_at").distinct().collect()[0][0].microsecond == 123456
    assert spark.read.parquet(f"{scratch}/{loading.RAW_TABLE}").count() == 2 * first


def test_second_incremental_load_replaces_its_rows(spark, sf001, scratch):
    first = sorted(map(str, loading.incremental_new_rows(spark, sf001, scratch).collect()))
    assert sorted(map(str, loading.incremental_new_rows(spark, sf001, scratch).collect())) == first


def test_dry_run_writes_nothing(spark, sf001):
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = {f for _, _, files in os.walk(folder) for f in files}
    loading.load_dry_run(spark, sf001, RUN_TS).collect()
    assert {f for _, _, files in os.walk(folder) for f in files} == before


def test_views_survive_a_failed_rebuild(spark, scratch):
    kinds = ", ".join(f"{c} string" for c in SOURCE_COLUMNS) + ", ingested_at timestamp"
    row = ["2026-01", "T", "3 ROOM", "1", "S", "01 TO 03", "60", "M", "1990", "60 years", "500000"]
    lookup = spark.createDataFrame([], ", ".join(f"{c} {k}" for c, k in zip(LOOKUP_COLUMNS, ["string", "double", "double", "string", "timestamp"])))
    materialize_staging(spark, spark.createDataFrame([(*row, dt.datetime(2026, 2, 1))], kinds), lookup, scratch)
    bad = spark.createDataFrame([("2026-13", *row[1:], dt.datetime(2026, 2, 1))], kinds)
    with pytest.raises(Exception):
        materialize_staging(spark, bad, lookup, scratch)
    assert spark.table("stage_transactions").count() == 1
