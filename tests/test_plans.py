"""Physical plans: the lookup is broadcast, filters reach the scan, no Python UDFs."""

from __future__ import annotations

from resalekit.plans import analytics, marts


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_monthly_summary_broadcasts_lookup_and_pushes_filters(spark, sf001):
    mart = marts.monthly_summary_frame(marts.staged_sales(spark, sf001), marts.staged_locations(spark, sf001))
    text = plan_text(mart)
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    assert "PushedFilters: [IsNotNull(month), IsNotNull(resale_price)]" in text
    assert "PushedFilters: [IsNotNull(geocode_status), EqualTo(geocode_status,OK)]" in text


def test_marts_have_no_python_evaluation(spark, sf001):
    staged = marts.staged_sales(spark, sf001)
    frames = [
        staged,
        marts.monthly_summary_frame(staged, marts.staged_locations(spark, sf001)),
        marts.affordability_index_frame(staged, "2026-12-15"),
        marts.quarterly_trends_frame(staged),
        analytics.rolling_12m_median(spark, sf001),
    ]
    for df in frames:
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(analytics.flat_type_mix_by_town(spark, sf001))
    assert "ReadSchema: struct<month:string,town:string,flat_type:string,resale_price:string>" in text
