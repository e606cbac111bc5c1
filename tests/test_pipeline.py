"""The whole run: reruns give the same tables; failed checks end the run but keep the tables."""

from __future__ import annotations

import os

import pytest

from resalekit.plans import pipeline, quality
from resalekit.plans.quality import DataQualityError

RUN_TS = "2026-12-15T03:00:00+00:00"
TABLES = ["raw_sales", "street_lookup", "monthly_summary", "affordability_index", "quarterly_trends", "quality_report"]


def snapshot(spark, wh):
    return {name: sorted(map(repr, spark.read.parquet(os.path.join(wh, name)).collect())) for name in TABLES}


def test_full_refresh_rerun_gives_same_tables(spark, sf001, scratch):
    wh = os.path.join(scratch, "wh")
    first = {r.relation: (r.row_count, r.checks_failed) for r in pipeline.full_refresh(spark, sf001, RUN_TS, "2026-12-15", wh).collect()}
    tables_after_first = snapshot(spark, wh)
    second = {r.relation: (r.row_count, r.checks_failed) for r in pipeline.full_refresh(spark, sf001, RUN_TS, "2026-12-15", wh).collect()}
    assert first == second
    assert snapshot(spark, wh) == tables_after_first
    assert set(first) == {
        "raw_sales",
        "street_lookup",
        "stage_transactions",
        "stage_locations",
        "monthly_summary",
        "affordability_index",
        "quarterly_trends",
    }
    report = spark.read.parquet(os.path.join(wh, "quality_report")).collect()
    assert len(report) == 24
    for relation in ("stage_transactions", "stage_locations", "monthly_summary", "affordability_index", "quarterly_trends"):
        assert first[relation][1] == sum(1 for r in report if r.relation == relation and not r.passed)
    assert first["raw_sales"][1] == 0 and first["street_lookup"][1] == 0


def test_failed_checks_end_the_run_but_keep_tables(spark, sf001, scratch):
    wh = os.path.join(scratch, "wh")
    with pytest.raises(DataQualityError):
        pipeline.full_refresh(spark, sf001, RUN_TS, "2026-12-15", wh, raise_on_failure=True)
    assert os.path.isdir(os.path.join(wh, "monthly_summary"))
    assert spark.read.parquet(os.path.join(wh, "quality_report")).count() == 24
    with pytest.raises(DataQualityError):
        quality.quality_report(spark, sf001, "2026-12-15", os.path.join(scratch, "wh2"), raise_on_failure=True)
