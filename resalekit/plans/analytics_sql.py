"""Reference SQL (DuckDB dialect) for the analytics and dashboard queries.

Each constant or function states what its query returns, independently of the
Spark plan; the tests compare the two on the same tables.
"""

from resalekit.plans.marts_sql import MONTHLY_SUMMARY_SQL, PPSQM, QUARTERLY_TRENDS_SQL, affordability_index_sql
from resalekit.plans.staging_sql import (
    STAGED_LOCATIONS_SQL,
    STAGED_SALES_SQL,
    exact_mean_sql,
    lower_median_sql,
    round_half_away_sql,
    round_ratio_sql,
)


def _growth_sql(base_year: int, final_year: int) -> str:
    return f"""
WITH s AS ({STAGED_SALES_SQL}),
m AS (
  SELECT town, flat_type,
         quantile_disc(resale_price, 0.5) FILTER (WHERE year(month) = {base_year}) AS median_base,
         quantile_disc(resale_price, 0.5) FILTER (WHERE year(month) = {final_year}) AS median_final
  FROM s WHERE town IS NOT NULL AND flat_type IS NOT NULL AND resale_price IS NOT NULL
  GROUP BY town, flat_type),
g AS (
  SELECT flat_type, town, median_base, median_final,
         {round_ratio_sql('median_final - median_base', 'median_base', 2, 100)} AS growth_pct
  FROM m WHERE median_base IS NOT NULL AND median_final IS NOT NULL AND median_base <> 0)
SELECT *, CAST(rank() OVER (PARTITION BY flat_type ORDER BY growth_pct DESC) AS INTEGER) AS growth_rank FROM g
"""


def town_growth_ranking_sql(base_year: int = 2021, final_year: int = 2025, k: int = 5) -> str:
    return f"SELECT * FROM ({_growth_sql(base_year, final_year)}) WHERE growth_rank <= {k}"


def _afford_rank_sql(as_of: str) -> str:
    return f"""
SELECT flat_type, town, affordability_index, transaction_count,
       CAST(rank() OVER (PARTITION BY flat_type ORDER BY affordability_index) AS INTEGER) AS affordability_rank
FROM ({affordability_index_sql(as_of)})
WHERE town IS NOT NULL AND flat_type IS NOT NULL AND affordability_index IS NOT NULL
"""


def most_affordable_towns_sql(as_of: str, k: int = 5) -> str:
    return f"SELECT * FROM ({_afford_rank_sql(as_of)}) WHERE affordability_rank <= {k}"


def growth_and_affordability_sql(as_of: str, base_year: int = 2021, final_year: int = 2025, k: int = 10) -> str:
    return f"""
SELECT g.flat_type, g.town, g.growth_pct, g.growth_rank, a.affordability_index, a.affordability_rank
FROM ({_growth_sql(base_year, final_year)}) g
JOIN ({_afford_rank_sql(as_of)}) a ON g.flat_type = a.flat_type AND g.town = a.town
WHERE g.growth_rank <= {k} AND a.affordability_rank <= {k}
"""


PRICE_BAND_SEGMENTS_SQL = f"""
WITH s AS ({STAGED_SALES_SQL}),
b AS (
  SELECT CAST(year(month) AS INTEGER) AS year, flat_type,
         CASE WHEN resale_price >= 1000000 THEN 1000000.0 WHEN resale_price >= 700000 THEN 700000.0
              WHEN resale_price >= 500000 THEN 500000.0 WHEN resale_price >= 300000 THEN 300000.0
              ELSE 0.0 END AS band_low,
         CASE WHEN resale_price >= 1000000 THEN NULL WHEN resale_price >= 700000 THEN 1000000.0
              WHEN resale_price >= 500000 THEN 700000.0 WHEN resale_price >= 300000 THEN 500000.0
              ELSE 300000.0 END AS band_high
  FROM s WHERE flat_type IS NOT NULL AND resale_price IS NOT NULL AND resale_price >= 0),
c AS (SELECT year, flat_type, band_low, band_high, count(*) AS transaction_count FROM b GROUP BY ALL)
SELECT *, {round_ratio_sql('transaction_count', 'sum(transaction_count) OVER (PARTITION BY year, flat_type)', 2, 100, 0)} AS share_pct
FROM c
"""

FLAT_TYPE_MIX_BY_TOWN_SQL = f"""
WITH s AS ({STAGED_SALES_SQL}),
c AS (SELECT town, flat_type, count(*) AS transaction_count FROM s GROUP BY ALL)
SELECT *, {round_ratio_sql('transaction_count', 'sum(transaction_count) OVER (PARTITION BY town)', 2, 100, 0)} AS share_pct
FROM c
"""

ROLLING_12M_MEDIAN_SQL = f"""
WITH s AS ({STAGED_SALES_SQL}),
m AS (SELECT DISTINCT month, town, flat_type FROM s)
SELECT m.month, m.town, m.flat_type, count(*) AS window_count,
       {round_half_away_sql(lower_median_sql('s.resale_price'), 0)} AS window_median
FROM m JOIN s ON m.town IS NOT DISTINCT FROM s.town AND m.flat_type IS NOT DISTINCT FROM s.flat_type
             AND s.month > m.month - INTERVAL 12 MONTH AND s.month <= m.month
GROUP BY m.month, m.town, m.flat_type
"""

YEARLY_SUMMARY_SQL = f"""
WITH s AS ({STAGED_SALES_SQL})
SELECT CAST(year(month) AS INTEGER) AS year, town, flat_type, count(*) AS transaction_count,
       {exact_mean_sql('resale_price', 0)} AS avg_resale_price,
       {round_half_away_sql(lower_median_sql('resale_price'), 0)} AS median_resale_price,
       {exact_mean_sql('floor_area_sqm', 1)} AS avg_floor_area_sqm,
       {round_half_away_sql(f'avg({PPSQM})', 0)} AS avg_price_per_sqm
FROM s GROUP BY 1, 2, 3
"""

YOY_MONTHLY_CHANGE_SQL = f"""
WITH m AS ({MONTHLY_SUMMARY_SQL})
SELECT a.month, a.town, a.flat_type, a.median_resale_price, b.median_resale_price AS prev_year_median,
       {round_ratio_sql('a.median_resale_price - b.median_resale_price', 'b.median_resale_price', 2, 100)} AS yoy_change_pct
FROM m a LEFT JOIN m b
  ON a.town IS NOT DISTINCT FROM b.town AND a.flat_type IS NOT DISTINCT FROM b.flat_type
 AND b.month = a.month - INTERVAL 12 MONTH
"""

PRICE_INDEX_CHAIN_SQL = f"""
WITH q AS ({QUARTERLY_TRENDS_SQL}),
b AS (
  SELECT *, first_value(median_resale_price IGNORE NULLS) OVER (
              PARTITION BY town, flat_type ORDER BY quarter
              ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS base_median
  FROM q)
SELECT quarter, town, flat_type, median_resale_price, base_median,
       {round_ratio_sql('median_resale_price', 'base_median', 2, 100)} AS price_index
FROM b
"""

QUARTER_GAPS_SQL = f"""
WITH q AS ({QUARTERLY_TRENDS_SQL}),
p AS (SELECT quarter, town, flat_type,
             lag(quarter) OVER (PARTITION BY town, flat_type ORDER BY quarter) AS previous_quarter FROM q)
SELECT quarter, town, flat_type, previous_quarter,
       CAST(datediff('month', previous_quarter, quarter) / 3 - 1 AS INTEGER) AS skipped_quarters
FROM p WHERE datediff('month', previous_quarter, quarter) > 3
"""

AFFORDABILITY_INDEX_HISTORY_SQL = f"""
WITH s AS ({STAGED_SALES_SQL}),
d AS (SELECT CAST(unnest(generate_series(DATE '2022-01-01', DATE '2026-10-01', INTERVAL 3 MONTH)) AS DATE) AS as_of),
g AS (
  SELECT d.as_of, town, flat_type, count(*) AS transaction_count,
         {exact_mean_sql('resale_price', 0)} AS avg_resale_price,
         {round_half_away_sql(lower_median_sql('resale_price'), 0)} AS median_resale_price,
         {exact_mean_sql('floor_area_sqm', 1)} AS avg_floor_area_sqm,
         {round_half_away_sql(f'avg({PPSQM})', 0)} AS avg_price_per_sqm
  FROM d JOIN s ON s.month >= date_trunc('month', d.as_of) - INTERVAL 24 MONTH AND s.month <= date_trunc('month', d.as_of)
  GROUP BY 1, 2, 3)
SELECT *, {round_ratio_sql('median_resale_price', 'avg_floor_area_sqm', 0)} AS affordability_index
FROM g
"""

TOP_PRICED_SALES_SQL = f"""
WITH s AS ({STAGED_SALES_SQL}),
r AS (
  SELECT CAST(year(month) AS INTEGER) AS year, town, flat_type, month, block, street_name, storey_range,
         floor_area_sqm, resale_price,
         CAST(rank() OVER (PARTITION BY year(month), town, flat_type ORDER BY resale_price DESC) AS INTEGER) AS price_rank
  FROM s WHERE town IS NOT NULL AND flat_type IS NOT NULL AND resale_price IS NOT NULL)
SELECT * FROM r WHERE price_rank <= 3
"""

TOP_STREETS_BY_VOLUME_SQL = f"""
WITH s AS ({STAGED_SALES_SQL}),
c AS (SELECT town, street_name, count(*) AS transaction_count FROM s
      WHERE town IS NOT NULL AND street_name IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY town ORDER BY transaction_count DESC, street_name) AS INTEGER) AS rank_in_town FROM c)
SELECT * FROM r WHERE rank_in_town <= 10
"""

LEASE_COHORT_SUMMARY_SQL = f"""
WITH s AS ({STAGED_SALES_SQL})
SELECT town, lease_commence_date, count(*) AS transaction_count,
       {round_half_away_sql(lower_median_sql(PPSQM), 0)} AS median_price_per_sqm
FROM s WHERE lease_commence_date IS NOT NULL GROUP BY ALL
"""

FLAT_MODEL_SUMMARY_SQL = f"""
WITH s AS ({STAGED_SALES_SQL})
SELECT flat_model, flat_type, count(*) AS transaction_count,
       {round_half_away_sql(lower_median_sql('resale_price'), 0)} AS median_resale_price,
       {exact_mean_sql('floor_area_sqm', 1)} AS avg_floor_area_sqm
FROM s GROUP BY ALL
"""

STOREY_RANGE_SUMMARY_SQL = f"""
WITH s AS ({STAGED_SALES_SQL})
SELECT storey_range, flat_type, count(*) AS transaction_count,
       {round_half_away_sql(lower_median_sql('resale_price'), 0)} AS median_resale_price,
       {round_half_away_sql(f'avg({PPSQM})', 0)} AS avg_price_per_sqm
FROM s GROUP BY ALL
"""

STREET_SUMMARY_SQL = f"""
WITH s AS ({STAGED_SALES_SQL}), l AS ({STAGED_LOCATIONS_SQL}),
p AS (SELECT street_name, avg(latitude) AS latitude, avg(longitude) AS longitude FROM l
      WHERE street_name IS NOT NULL GROUP BY street_name),
g AS (SELECT street_name, count(*) AS transaction_count,
             {round_half_away_sql(lower_median_sql('resale_price'), 0)} AS median_resale_price,
             min(month) AS first_month, max(month) AS last_month
      FROM s WHERE street_name IS NOT NULL GROUP BY street_name)
SELECT g.*, p.latitude, p.longitude FROM g LEFT JOIN p USING (street_name)
"""

PRICE_HEATMAP_GRID_SQL = f"""
WITH s AS ({STAGED_SALES_SQL}), l AS ({STAGED_LOCATIONS_SQL}),
p AS (SELECT street_name, avg(latitude) AS latitude, avg(longitude) AS longitude FROM l
      WHERE street_name IS NOT NULL GROUP BY street_name),
j AS (SELECT CAST(year(s.month) AS INTEGER) AS year, floor(p.latitude / 0.01) * 0.01 AS cell_lat,
             floor(p.longitude / 0.01) * 0.01 AS cell_lon, s.resale_price
      FROM s JOIN p ON s.street_name = p.street_name)
SELECT year, cell_lat, cell_lon, count(*) AS transaction_count,
       {round_half_away_sql(lower_median_sql('resale_price'), 0)} AS median_resale_price
FROM j GROUP BY ALL
"""

PRICE_SERIES_SQL = f"""
SELECT month, town, flat_type, median_resale_price, transaction_count FROM ({MONTHLY_SUMMARY_SQL})
"""

PRICE_MAP_POINTS_SQL = f"""
SELECT month, town, flat_type, latitude, longitude, median_resale_price, transaction_count
FROM ({MONTHLY_SUMMARY_SQL}) WHERE latitude IS NOT NULL
"""

QOQ_SERIES_SQL = f"""
SELECT quarter, town, flat_type, median_resale_price, prev_quarter_median, qoq_change_pct
FROM ({QUARTERLY_TRENDS_SQL})
"""


def town_comparison_sql(as_of: str) -> str:
    return f"""
SELECT town, flat_type, avg_price_per_sqm, affordability_index, transaction_count,
       CAST(row_number() OVER (ORDER BY avg_price_per_sqm ASC NULLS LAST, town ASC NULLS LAST,
                                        flat_type ASC NULLS LAST) AS BIGINT) AS position
FROM ({affordability_index_sql(as_of)})
"""


SLICE_MART_SQL = f"""
SELECT * FROM ({QUARTERLY_TRENDS_SQL})
WHERE town IN ('KELVARA', 'MOSSANE') AND flat_type IN ('4 ROOM', '5 ROOM')
  AND quarter BETWEEN DATE '2020-01-01' AND DATE '2024-12-31'
"""

_LEASE_PATTERN = "'^([0-9]+) years?( ([0-9]+) months?)?$'"
_LEASE_LEFT = (
    f"(TRY_CAST(regexp_extract(remaining_lease, {_LEASE_PATTERN}, 1) AS INTEGER) "
    f"+ coalesce(TRY_CAST(regexp_extract(remaining_lease, {_LEASE_PATTERN}, 3) AS INTEGER), 0) / 12.0)"
)

LEASE_DECAY_SUMMARY_SQL = f"""
WITH s AS ({STAGED_SALES_SQL}),
b AS (SELECT flat_type, CAST(floor({_LEASE_LEFT} / 10) * 10 AS INTEGER) AS remaining_lease_band,
             floor_area_sqm, resale_price FROM s)
SELECT flat_type, remaining_lease_band, count(*) AS transaction_count,
       {round_half_away_sql(lower_median_sql(PPSQM), 0)} AS median_price_per_sqm,
       {exact_mean_sql('floor_area_sqm', 1)} AS avg_floor_area_sqm
FROM b WHERE remaining_lease_band IS NOT NULL GROUP BY ALL
"""
