"""Every query that has reference SQL, compared with it on the small and the odd tables."""

from __future__ import annotations

from functools import partial

import pytest

from resalekit.plans import (
    analytics,
    analytics_sql,
    dashboards,
    geocoding,
    geocoding_sql,
    loading,
    loading_sql,
    marts,
    marts_sql,
    pipeline,
    quality,
    quality_sql,
)
from tests.compare import assert_matches

AS_OF = "2026-12-15"
RUN_TS = "2026-12-15T03:00:00+00:00"

CASES = {
    "monthly_summary": (marts.monthly_summary, marts_sql.MONTHLY_SUMMARY_SQL),
    "affordability_index": (partial(marts.affordability_index, as_of=AS_OF), marts_sql.affordability_index_sql(AS_OF)),
    "quarterly_trends": (marts.quarterly_trends, marts_sql.QUARTERLY_TRENDS_SQL),
    "town_growth_ranking": (analytics.town_growth_ranking, analytics_sql.town_growth_ranking_sql()),
    "most_affordable_towns": (partial(analytics.most_affordable_towns, as_of=AS_OF), analytics_sql.most_affordable_towns_sql(AS_OF)),
    "growth_and_affordability": (
        partial(analytics.growth_and_affordability, as_of=AS_OF),
        analytics_sql.growth_and_affordability_sql(AS_OF),
    ),
    "price_band_segments": (analytics.price_band_segments, analytics_sql.PRICE_BAND_SEGMENTS_SQL),
    "flat_type_mix_by_town": (analytics.flat_type_mix_by_town, analytics_sql.FLAT_TYPE_MIX_BY_TOWN_SQL),
    "rolling_12m_median": (analytics.rolling_12m_median, analytics_sql.ROLLING_12M_MEDIAN_SQL),
    "yearly_summary": (analytics.yearly_summary, analytics_sql.YEARLY_SUMMARY_SQL),
    "yoy_monthly_change": (analytics.yoy_monthly_change, analytics_sql.YOY_MONTHLY_CHANGE_SQL),
    "price_index_chain": (analytics.price_index_chain, analytics_sql.PRICE_INDEX_CHAIN_SQL),
    "quarter_gaps": (analytics.quarter_gaps, analytics_sql.QUARTER_GAPS_SQL),
    "affordability_index_history": (analytics.affordability_index_history, analytics_sql.AFFORDABILITY_INDEX_HISTORY_SQL),
    "top_priced_sales": (analytics.top_priced_sales, analytics_sql.TOP_PRICED_SALES_SQL),
    "top_streets_by_volume": (analytics.top_streets_by_volume, analytics_sql.TOP_STREETS_BY_VOLUME_SQL),
    "lease_cohort_summary": (analytics.lease_cohort_summary, analytics_sql.LEASE_COHORT_SUMMARY_SQL),
    "flat_model_summary": (analytics.flat_model_summary, analytics_sql.FLAT_MODEL_SUMMARY_SQL),
    "storey_range_summary": (analytics.storey_range_summary, analytics_sql.STOREY_RANGE_SUMMARY_SQL),
    "lease_decay_summary": (analytics.lease_decay_summary, analytics_sql.LEASE_DECAY_SUMMARY_SQL),
    "street_summary": (analytics.street_summary, analytics_sql.STREET_SUMMARY_SQL),
    "price_heatmap_grid": (analytics.price_heatmap_grid, analytics_sql.PRICE_HEATMAP_GRID_SQL),
    "price_series": (dashboards.price_series, analytics_sql.PRICE_SERIES_SQL),
    "town_comparison": (partial(dashboards.town_comparison, as_of=AS_OF), analytics_sql.town_comparison_sql(AS_OF)),
    "price_map_points": (dashboards.price_map_points, analytics_sql.PRICE_MAP_POINTS_SQL),
    "qoq_series": (dashboards.qoq_series, analytics_sql.QOQ_SERIES_SQL),
    "slice_mart": (dashboards.slice_mart, analytics_sql.SLICE_MART_SQL),
    "stage_transactions": (pipeline.stage_transactions, quality_sql.STAGE_TRANSACTIONS_SQL),
    "stage_locations": (pipeline.stage_locations, quality_sql.STAGE_LOCATIONS_SQL),
    "build_marts": (partial(pipeline.build_marts, as_of=AS_OF), quality_sql.build_marts_sql(AS_OF)),
    "quality_report": (partial(quality.quality_report, as_of=AS_OF), quality_sql.quality_report_sql(AS_OF)),
    "check_not_null": (quality.check_not_null, quality_sql.check_not_null_sql()),
    "check_unique": (quality.check_unique, quality_sql.CHECK_UNIQUE_SQL),
    "check_accepted_values": (quality.check_accepted_values, quality_sql.CHECK_ACCEPTED_VALUES_SQL),
    "check_grain": (quality.check_grain, quality_sql.CHECK_GRAIN_SQL),
    "quarantine_bad_rows": (quality.quarantine_bad_rows, quality_sql.QUARANTINE_BAD_ROWS_SQL),
    "cast_failure_counts": (quality.cast_failure_counts, quality_sql.CAST_FAILURE_COUNTS_SQL),
    "mart_reconciliation": (partial(quality.mart_reconciliation, as_of=AS_OF), quality_sql.mart_reconciliation_sql(AS_OF)),
    "csv_scan": (loading.csv_scan, loading_sql.CSV_SCAN_SQL),
    "required_columns": (loading.required_columns, loading_sql.REQUIRED_COLUMNS_SQL),
    "load_raw_append": (partial(loading.load_raw_append, run_ts=RUN_TS), loading_sql.landed_batch_sql(RUN_TS)),
    "load_raw_backfill": (partial(loading.load_raw_backfill, run_ts=RUN_TS), loading_sql.landed_batch_sql(RUN_TS)),
    "load_dry_run": (partial(loading.load_dry_run, run_ts=RUN_TS), loading_sql.load_dry_run_sql(RUN_TS)),
    "ingest_batch_profile": (loading.ingest_batch_profile, loading_sql.INGEST_BATCH_PROFILE_SQL),
    "exact_duplicate_rows": (loading.exact_duplicate_rows, loading_sql.EXACT_DUPLICATE_ROWS_SQL),
    "incremental_new_rows": (loading.incremental_new_rows, loading_sql.INCREMENTAL_NEW_ROWS_SQL),
    "raw_value_variants": (loading.raw_value_variants, loading_sql.RAW_VALUE_VARIANTS_SQL),
    "classify_geocode": (geocoding.classify_geocode, geocoding_sql.CLASSIFY_GEOCODE_SQL),
    "geocode_streets": (partial(geocoding.geocode_streets, run_ts=RUN_TS), geocoding_sql.geocode_streets_sql(RUN_TS)),
    "geocode_dry_run": (partial(geocoding.geocode_dry_run, run_ts=RUN_TS), geocoding_sql.geocode_dry_run_sql(RUN_TS)),
    "geocode_status_counts": (geocoding.geocode_status_counts, geocoding_sql.GEOCODE_STATUS_COUNTS_SQL),
    "unmatched_count": (geocoding.unmatched_count, geocoding_sql.UNMATCHED_COUNT_SQL),
    "geocode_new_streets_only": (
        partial(geocoding.geocode_new_streets_only, run_ts=RUN_TS),
        geocoding_sql.geocode_new_streets_only_sql(RUN_TS),
    ),
    "lookup_upsert": (partial(geocoding.lookup_upsert, run_ts=RUN_TS), geocoding_sql.lookup_upsert_sql(RUN_TS)),
    "unmatched_streets": (geocoding.unmatched_streets, geocoding_sql.UNMATCHED_STREETS_SQL),
    "lookup_coverage_by_town": (geocoding.lookup_coverage_by_town, geocoding_sql.LOOKUP_COVERAGE_BY_TOWN_SQL),
    "enrich_sales_csv": (partial(geocoding.enrich_sales_csv, run_ts=RUN_TS), geocoding_sql.enrich_sales_csv_sql(RUN_TS)),
    "geocode_retry_profile": (geocoding.geocode_retry_profile, geocoding_sql.GEOCODE_RETRY_PROFILE_SQL),
    "lookup_changes": (partial(geocoding.lookup_changes, run_ts=RUN_TS), geocoding_sql.lookup_changes_sql(RUN_TS)),
}

# Every query runs again on the odd tables (NULLs, repeated rows and repeated keys).
ODD = sorted(CASES)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_small(spark, sf001, name):
    fn, sql = CASES[name]
    assert_matches(fn(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name", ODD)
def test_matches_reference_sql_odd(spark, odd, name):
    fn, sql = CASES[name]
    assert_matches(fn(spark, odd), sql, odd)
