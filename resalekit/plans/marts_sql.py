"""Reference SQL (DuckDB dialect) for the three summary marts, used by the tests."""

from resalekit.plans.staging_sql import (
    STAGED_LOCATIONS_SQL,
    STAGED_SALES_SQL,
    exact_mean_sql,
    lower_median_sql,
    round_half_away_sql,
    round_ratio_sql,
)

PPSQM = "CASE WHEN floor_area_sqm <> 0 THEN resale_price / floor_area_sqm END"

MONTHLY_SUMMARY_SQL = f"""
WITH s AS ({STAGED_SALES_SQL}), l AS ({STAGED_LOCATIONS_SQL}),
j AS (SELECT s.*, l.latitude, l.longitude FROM s LEFT JOIN l ON s.street_name = l.street_name)
SELECT month, town, flat_type,
       count(*) AS transaction_count,
       {exact_mean_sql('resale_price', 0)} AS avg_resale_price,
       {round_half_away_sql(lower_median_sql('resale_price'), 0)} AS median_resale_price,
       {round_half_away_sql(f'avg({PPSQM})', 0)} AS avg_price_per_sqm,
       {exact_mean_sql('floor_area_sqm', 1)} AS avg_floor_area_sqm,
       avg(latitude) AS latitude,
       avg(longitude) AS longitude
FROM j GROUP BY month, town, flat_type
"""


def affordability_index_sql(as_of: str) -> str:
    """The affordability mart as of a date given as 'YYYY-MM-DD'."""
    return f"""
WITH s AS ({STAGED_SALES_SQL}),
g AS (
  SELECT town, flat_type, count(*) AS transaction_count,
         {exact_mean_sql('resale_price', 0)} AS avg_resale_price,
         {round_half_away_sql(lower_median_sql('resale_price'), 0)} AS median_resale_price,
         {exact_mean_sql('floor_area_sqm', 1)} AS avg_floor_area_sqm,
         {round_half_away_sql(f'avg({PPSQM})', 0)} AS avg_price_per_sqm
  FROM s
  WHERE month >= date_trunc('month', DATE '{as_of}') - INTERVAL 24 MONTH
  GROUP BY town, flat_type)
SELECT *, {round_ratio_sql('median_resale_price', 'avg_floor_area_sqm', 0)}
          AS affordability_index
FROM g
"""


QUARTERLY_TRENDS_SQL = f"""
WITH s AS ({STAGED_SALES_SQL}),
g AS (
  SELECT CAST(date_trunc('quarter', month) AS DATE) AS quarter, town, flat_type,
         count(*) AS transaction_count,
         {exact_mean_sql('resale_price', 0)} AS avg_resale_price,
         {round_half_away_sql(lower_median_sql('resale_price'), 0)} AS median_resale_price
  FROM s GROUP BY 1, 2, 3),
p AS (
  SELECT *, lag(median_resale_price) OVER (PARTITION BY town, flat_type ORDER BY quarter) AS prev_quarter_median
  FROM g)
SELECT *, {round_ratio_sql('median_resale_price - prev_quarter_median', 'prev_quarter_median', 2, 100)}
          AS qoq_change_pct
FROM p
"""
