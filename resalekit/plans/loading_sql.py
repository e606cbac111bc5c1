"""Reference SQL (DuckDB dialect) for reading landed files and profiling the raw table."""

from resalekit.plans.staging_sql import WHITESPACE_SQL
from resalekit.schemas import SOURCE_COLUMNS

_FIELD = "',(\"(?:[^\"]|\"\")*\"|[^,]*)'"


def _unquote(f: str) -> str:
    text = f"(CASE WHEN length({f}) >= 2 AND {f} LIKE '\"%\"' THEN replace(substr({f}, 2, length({f}) - 2), '\"\"', '\"') ELSE {f} END)"
    return f"nullif({text}, '')"


def _field(c: str) -> str:
    f = f"(CASE WHEN list_contains(h.header, '{c}') THEN d.fields[list_position(h.header, '{c}')] END)"
    return f"{_unquote(f)} AS {c}"


CSV_SCAN_SQL = f"""
WITH h AS (SELECT file_path, string_split(line, ',') AS header FROM resale_csv_lines WHERE line_no = 1),
d AS (SELECT file_path, line_no, regexp_extract_all(',' || line, {_FIELD}, 1) AS fields
      FROM resale_csv_lines WHERE line_no > 1 AND line <> '')
SELECT d.file_path, d.line_no, {', '.join(_field(c) for c in SOURCE_COLUMNS)}
FROM d JOIN h ON d.file_path = h.file_path
"""

_REQUIRED = "[" + ", ".join(f"'{c}'" for c in SOURCE_COLUMNS) + "]"

REQUIRED_COLUMNS_SQL = f"""
WITH h AS (SELECT file_path, string_split(line, ',') AS header FROM resale_csv_lines WHERE line_no = 1)
SELECT file_path,
       list_sort(list_filter({_REQUIRED}, lambda x: NOT list_contains(header, x))) AS missing_columns,
       list_sort(list_distinct(list_filter(header, lambda x: NOT list_contains({_REQUIRED}, x)))) AS extra_columns,
       len(list_filter({_REQUIRED}, lambda x: NOT list_contains(header, x))) = 0 AS accepted
FROM h
"""


def landed_batch_sql(run_ts: str) -> str:
    """Records of accepted files stamped with ``run_ts`` (an ISO timestamp with offset)."""
    cols = ", ".join(SOURCE_COLUMNS)
    return f"""
WITH r AS ({CSV_SCAN_SQL}), c AS ({REQUIRED_COLUMNS_SQL})
SELECT {cols}, CAST(TIMESTAMPTZ '{run_ts}' AS TIMESTAMPTZ) AS ingested_at
FROM r WHERE file_path IN (SELECT file_path FROM c WHERE accepted)
"""


def load_dry_run_sql(run_ts: str, n: int = 5) -> str:
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in SOURCE_COLUMNS)
    return f"SELECT * FROM ({landed_batch_sql(run_ts)}) ORDER BY {order} LIMIT {n}"


_RAW = ", ".join(SOURCE_COLUMNS + ["ingested_at"])

INGEST_BATCH_PROFILE_SQL = f"""
SELECT ingested_at, count(*) AS row_count, count(*) FILTER (WHERE month IS NULL) AS null_month_rows,
       min(month) AS min_month, max(month) AS max_month, count(DISTINCT month) AS distinct_months,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM resale_raw r2 WHERE r2.ingested_at = r.ingested_at)) AS repeated_rows
FROM resale_raw r GROUP BY ingested_at
"""

EXACT_DUPLICATE_ROWS_SQL = f"""
SELECT {_RAW}, count(*) AS copies FROM resale_raw GROUP BY ALL HAVING count(*) >= 2
"""

INCREMENTAL_NEW_ROWS_SQL = f"""
WITH l AS (SELECT max(ingested_at) AS latest FROM resale_raw),
c AS (SELECT {', '.join(SOURCE_COLUMNS)},
             count(*) FILTER (WHERE ingested_at = (SELECT latest FROM l)) AS k,
             count(*) FILTER (WHERE ingested_at <> (SELECT latest FROM l)) AS j
      FROM resale_raw GROUP BY ALL)
SELECT {', '.join(SOURCE_COLUMNS)}, (SELECT latest FROM l) AS ingested_at
FROM (SELECT *, unnest(range(k - j)) AS copy FROM c WHERE k > j)
"""

RAW_VALUE_VARIANTS_SQL = f"""
WITH p AS (
  SELECT 'town' AS column_name, town AS raw_value FROM resale_raw
  UNION ALL SELECT 'flat_type', flat_type FROM resale_raw
  UNION ALL SELECT 'street_name', street_name FROM resale_raw),
c AS (SELECT column_name, raw_value, count(*) AS rows FROM p WHERE raw_value IS NOT NULL GROUP BY ALL),
n AS (SELECT *, upper(trim(raw_value, {WHITESPACE_SQL})) AS normalised_value FROM c)
SELECT column_name, raw_value, normalised_value, rows,
       count(*) OVER (PARTITION BY column_name, normalised_value) AS variants
FROM n
"""
