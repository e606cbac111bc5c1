"""Reference SQL (DuckDB dialect) for the history of exports."""

from resalekit.schemas import SOURCE_COLUMNS

_RECORD = ", ".join(SOURCE_COLUMNS)
_SAME = " AND ".join(f"g.{c} IS NOT DISTINCT FROM r.{c}" for c in SOURCE_COLUMNS)
_OF_GRID = ", ".join(f"g.{c}" for c in SOURCE_COLUMNS)

# Every record in every export, with its copies there; a change of copies starts a new run.
EXPORT_HISTORY_SQL = f"""
WITH loads AS (SELECT DISTINCT ingested_at AS loaded FROM resale_exports),
counts AS (SELECT {_RECORD}, ingested_at AS loaded, count(*) AS copies FROM resale_exports GROUP BY ALL),
grid AS (SELECT * FROM (SELECT DISTINCT {_RECORD} FROM resale_exports), loads),
filled AS (
    SELECT {_OF_GRID}, g.loaded, coalesce(r.copies, 0) AS copies
    FROM grid g LEFT JOIN counts r ON g.loaded = r.loaded AND {_SAME}
),
changes AS (
    SELECT *, lag(copies, 1, 0) OVER (PARTITION BY {_RECORD} ORDER BY loaded) AS was FROM filled
),
dated AS (
    SELECT *, lead(loaded) OVER (PARTITION BY {_RECORD} ORDER BY loaded) AS until FROM changes WHERE copies <> was
)
SELECT {_RECORD}, copies, loaded AS valid_from, until AS valid_to FROM dated WHERE copies > 0
"""
