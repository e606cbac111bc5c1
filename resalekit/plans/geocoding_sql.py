"""Reference SQL (DuckDB dialect) for the geocoding queries."""

from resalekit.plans.staging_sql import STAGED_LOCATIONS_SQL, STAGED_SALES_SQL, WHITESPACE_SQL, round_ratio_sql


def _decimal_text(expr: str) -> str:
    t = f"trim({expr}, {WHITESPACE_SQL})"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST({t} AS DOUBLE) END)"


_VALID = "json_valid(body)"
_LAT = _decimal_text("json_extract_string(body, '$.results[0].LATITUDE')")
_LON = _decimal_text("json_extract_string(body, '$.results[0].LONGITUDE')")
_STATUS = f"""
CASE WHEN status_code IS NULL OR status_code <> 200 THEN 'ERROR'
     WHEN NOT coalesce({_VALID}, false) THEN 'ERROR'
     WHEN json_type(body) <> 'OBJECT' THEN 'ERROR'
     WHEN json_type(body, '$.results') = 'ARRAY' AND json_array_length(body, '$.results') > 0 THEN
          CASE WHEN {_LAT} IS NOT NULL AND {_LON} IS NOT NULL THEN 'OK' ELSE 'ERROR' END
     ELSE 'NOT_FOUND' END"""

CLASSIFIED_SQL = f"""
SELECT street_name, attempt, requested_at, status_code, s AS geocode_status,
       CASE WHEN s = 'OK' THEN lat END AS latitude, CASE WHEN s = 'OK' THEN lon END AS longitude
FROM (SELECT *, {_STATUS} AS s,
             CASE WHEN coalesce({_VALID}, false) THEN {_LAT} END AS lat,
             CASE WHEN coalesce({_VALID}, false) THEN {_LON} END AS lon
      FROM (SELECT DISTINCT * FROM geocode_responses))
"""

CLASSIFY_GEOCODE_SQL = f"""
SELECT street_name, attempt, requested_at, geocode_status, latitude, longitude FROM ({CLASSIFIED_SQL})
"""


def resolved_sql(keys_sql: str, run_ts: str) -> str:
    """Lookup rows for the street keys selected by ``keys_sql`` (one column, street_name)."""
    return f"""
WITH k AS ({keys_sql}),
d AS (SELECT street_name, arg_min(struct_pack(geocode_status := geocode_status, latitude := latitude, longitude := longitude),
                                   struct_pack(attempt := attempt, requested_at := requested_at)) AS d
      FROM ({CLASSIFIED_SQL}) WHERE attempt BETWEEN 1 AND 3 AND status_code = 200 GROUP BY street_name)
SELECT k.street_name, d.d.latitude AS latitude, d.d.longitude AS longitude,
       coalesce(d.d.geocode_status, 'ERROR') AS geocode_status, TIMESTAMPTZ '{run_ts}' AS geocoded_at
FROM k LEFT JOIN d ON k.street_name = d.street_name
"""


RAW_KEYS_SQL = "SELECT DISTINCT street_name FROM resale_raw WHERE street_name IS NOT NULL"


def geocode_streets_sql(run_ts: str) -> str:
    return resolved_sql(RAW_KEYS_SQL, run_ts)


def geocode_dry_run_sql(run_ts: str) -> str:
    return resolved_sql(f"SELECT street_name FROM ({RAW_KEYS_SQL}) ORDER BY street_name LIMIT 10", run_ts)


def geocode_new_streets_only_sql(run_ts: str) -> str:
    keys = f"SELECT street_name FROM ({RAW_KEYS_SQL}) WHERE street_name NOT IN (SELECT street_name FROM street_locations)"
    return resolved_sql(keys, run_ts)


def lookup_upsert_sql(run_ts: str) -> str:
    return f"""
WITH n AS ({geocode_streets_sql(run_ts)})
SELECT * FROM n
UNION ALL
SELECT street_name, latitude, longitude, geocode_status, geocoded_at FROM street_locations
WHERE street_name NOT IN (SELECT street_name FROM n)
"""


def lookup_changes_sql(run_ts: str) -> str:
    return f"""
WITH n AS ({geocode_streets_sql(run_ts)})
SELECT o.street_name, o.geocode_status AS old_status, n.geocode_status AS new_status,
       o.latitude AS old_latitude, n.latitude AS new_latitude, o.longitude AS old_longitude, n.longitude AS new_longitude
FROM street_locations o JOIN n ON o.street_name = n.street_name
WHERE o.geocode_status IS DISTINCT FROM n.geocode_status OR o.latitude IS DISTINCT FROM n.latitude
   OR o.longitude IS DISTINCT FROM n.longitude
"""


def enrich_sales_csv_sql(run_ts: str) -> str:
    return f"""
WITH n AS ({geocode_streets_sql(run_ts)})
SELECT r.*, n.latitude, n.longitude FROM resale_raw r LEFT JOIN n ON r.street_name = n.street_name
"""


GEOCODE_STATUS_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE geocode_status = 'OK') AS ok_count,
       count(*) FILTER (WHERE geocode_status = 'NOT_FOUND') AS not_found_count,
       count(*) FILTER (WHERE geocode_status = 'ERROR') AS error_count
FROM street_locations
"""

UNMATCHED_COUNT_SQL = """
SELECT count(*) AS total_rows, count(*) FILTER (WHERE l.latitude IS NULL) AS unmatched_rows
FROM resale_raw r LEFT JOIN street_locations l ON r.street_name = l.street_name
"""

UNMATCHED_STREETS_SQL = f"""
WITH s AS ({STAGED_SALES_SQL}), l AS ({STAGED_LOCATIONS_SQL})
SELECT street_name, count(*) AS transaction_count, min(month) AS first_month, max(month) AS last_month
FROM s WHERE street_name IS NOT NULL AND street_name NOT IN (SELECT street_name FROM l WHERE street_name IS NOT NULL)
GROUP BY street_name
"""

LOOKUP_COVERAGE_BY_TOWN_SQL = f"""
WITH s AS ({STAGED_SALES_SQL}), l AS ({STAGED_LOCATIONS_SQL}),
c AS (SELECT town, count(*) AS transaction_count,
             count(*) FILTER (WHERE street_name IN (SELECT street_name FROM l WHERE street_name IS NOT NULL)) AS located_count
      FROM s GROUP BY town)
SELECT *, {round_ratio_sql('located_count', 'transaction_count', 2, 100, 0)} AS located_pct FROM c
"""

GEOCODE_RETRY_PROFILE_SQL = """
SELECT attempt, status_code, count(*) AS responses, count(DISTINCT street_name) AS streets
FROM (SELECT DISTINCT * FROM geocode_responses) GROUP BY ALL
"""
