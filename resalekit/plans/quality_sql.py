"""Reference SQL (DuckDB dialect) for the quality checks, quarantine and reconciliation."""

from resalekit.plans.marts_sql import MONTHLY_SUMMARY_SQL, QUARTERLY_TRENDS_SQL, affordability_index_sql
from resalekit.plans.staging_sql import STAGED_LOCATIONS_SQL, STAGED_SALES_SQL, WHITESPACE_SQL
from resalekit.schemas import ACCEPTED_FLAT_TYPES, RAW_COLUMNS

_ACCEPTED = ", ".join(f"'{v}'" for v in ACCEPTED_FLAT_TYPES)

# Checks declared per relation (mirrors the job's lists).
_NOT_NULL = {
    "stage_transactions": ["month", "town", "flat_type", "street_name", "floor_area_sqm", "resale_price"],
    "stage_locations": ["street_name", "latitude", "longitude"],
    "monthly_summary": ["month", "town", "flat_type", "transaction_count", "avg_resale_price", "median_resale_price"],
    "affordability_index": ["town", "flat_type", "affordability_index"],
    "quarterly_trends": ["quarter", "town", "flat_type", "median_resale_price"],
}


def _relations(as_of: str) -> str:
    return f"""
stage_transactions AS ({STAGED_SALES_SQL}),
stage_locations AS ({STAGED_LOCATIONS_SQL}),
monthly_summary AS ({MONTHLY_SUMMARY_SQL}),
affordability_index AS ({affordability_index_sql(as_of)}),
quarterly_trends AS ({QUARTERLY_TRENDS_SQL})"""


def quality_report_sql(as_of: str) -> str:
    parts = []
    for rel, cols in _NOT_NULL.items():
        for c in cols:
            parts.append(
                f"SELECT '{rel}' AS relation, '{c}' AS column_name, 'not_null' AS check_name, "
                f"count(*) FILTER (WHERE {c} IS NULL) AS failures FROM {rel}"
            )
    parts.append(
        "SELECT 'stage_locations', 'street_name', 'unique', count(*) FROM "
        "(SELECT street_name FROM stage_locations WHERE street_name IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"
    )
    parts.append(
        "SELECT 'stage_transactions', 'flat_type', 'accepted_values', count(DISTINCT flat_type) FROM stage_transactions "
        f"WHERE flat_type IS NOT NULL AND flat_type NOT IN ({_ACCEPTED})"
    )
    union = "\nUNION ALL ".join(parts)
    return f"WITH {_relations(as_of)}, r AS ({union}) SELECT *, failures = 0 AS passed FROM r"


def check_not_null_sql(column: str = "resale_price") -> str:
    return f"SELECT * FROM ({STAGED_SALES_SQL}) WHERE {column} IS NULL"


CHECK_UNIQUE_SQL = f"""
SELECT street_name, count(*) AS occurrences FROM ({STAGED_LOCATIONS_SQL})
WHERE street_name IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

CHECK_ACCEPTED_VALUES_SQL = f"""
SELECT flat_type, count(*) AS occurrences FROM ({STAGED_SALES_SQL})
WHERE flat_type IS NOT NULL AND flat_type NOT IN ({_ACCEPTED}) GROUP BY 1
"""

CHECK_GRAIN_SQL = f"""
SELECT month, town, flat_type, count(*) AS occurrences FROM ({MONTHLY_SUMMARY_SQL})
GROUP BY ALL HAVING count(*) > 1
"""


def _trim(c: str) -> str:
    return f"trim({c}, {WHITESPACE_SQL})"


def _decimal_ok(c: str) -> str:
    t = _trim(c)
    return (
        f"(regexp_full_match({t}, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') "
        f"AND NOT isinf(TRY_CAST({t} AS DOUBLE)))"
    )


def _whole_ok(c: str) -> str:
    t = _trim(c)
    return f"(regexp_full_match({t}, '[+-]?[0-9]+') AND TRY_CAST({t} AS BIGINT) IS NOT NULL)"


_FLAT = f"upper({_trim('flat_type')})"
_REASONS = [
    ("bad_floor_area", f"floor_area_sqm IS NULL OR NOT coalesce({_decimal_ok('floor_area_sqm')}, false)"),
    ("bad_month", "month IS NOT NULL AND try_strptime(month, '%Y-%m') IS NULL"),
    ("bad_price", f"resale_price IS NOT NULL AND NOT coalesce({_decimal_ok('resale_price')}, false)"),
    ("flat_type_not_accepted", f"{_FLAT} IS NOT NULL AND {_FLAT} NOT IN ({_ACCEPTED})"),
    ("missing_month", "month IS NULL"),
    ("missing_price", "resale_price IS NULL"),
    ("null_flat_type", "flat_type IS NULL"),
    ("null_street_name", "street_name IS NULL"),
    ("null_town", "town IS NULL"),
]

QUARANTINE_BAD_ROWS_SQL = f"""
SELECT {', '.join(RAW_COLUMNS)}, reasons FROM (
  SELECT *, list_sort(list_filter([{', '.join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in _REASONS)}],
                                  lambda x: x IS NOT NULL)) AS reasons
  FROM resale_raw)
WHERE len(reasons) > 0
"""

CAST_FAILURE_COUNTS_SQL = f"""
WITH k AS (SELECT * FROM resale_raw WHERE month IS NOT NULL AND resale_price IS NOT NULL)
SELECT 'floor_area_sqm' AS column_name, count(floor_area_sqm) AS present,
       count(*) FILTER (WHERE floor_area_sqm IS NOT NULL AND NOT coalesce({_decimal_ok('floor_area_sqm')}, false)) AS failed FROM k
UNION ALL
SELECT 'lease_commence_date', count(lease_commence_date),
       count(*) FILTER (WHERE lease_commence_date IS NOT NULL AND NOT coalesce({_whole_ok('lease_commence_date')}, false)) FROM k
UNION ALL
SELECT 'resale_price', count(resale_price),
       count(*) FILTER (WHERE NOT coalesce({_decimal_ok('resale_price')}, false)) FROM k
"""


def mart_reconciliation_sql(as_of: str) -> str:
    return f"""
WITH {_relations(as_of)},
r AS (
  SELECT 'monthly_summary' AS summary, (SELECT count(*) FROM stage_transactions) AS staged_rows,
         (SELECT coalesce(sum(transaction_count), 0) FROM monthly_summary) AS summed_count
  UNION ALL
  SELECT 'affordability_index',
         (SELECT count(*) FROM stage_transactions WHERE month >= date_trunc('month', DATE '{as_of}') - INTERVAL 24 MONTH),
         (SELECT coalesce(sum(transaction_count), 0) FROM affordability_index)
  UNION ALL
  SELECT 'quarterly_trends', (SELECT count(*) FROM stage_transactions),
         (SELECT coalesce(sum(transaction_count), 0) FROM quarterly_trends))
SELECT summary, staged_rows, CAST(summed_count AS BIGINT) AS summed_count,
       CAST(summed_count - staged_rows AS BIGINT) AS difference, summed_count = staged_rows AS passed
FROM r
"""


def build_marts_sql(as_of: str) -> str:
    return f"""
WITH {_relations(as_of)}
SELECT 'stage_transactions' AS relation, count(*) AS row_count FROM stage_transactions
UNION ALL SELECT 'stage_locations', count(*) FROM stage_locations
UNION ALL SELECT 'monthly_summary', count(*) FROM monthly_summary
UNION ALL SELECT 'affordability_index', count(*) FROM affordability_index
UNION ALL SELECT 'quarterly_trends', count(*) FROM quarterly_trends
"""


STAGE_TRANSACTIONS_SQL = STAGED_SALES_SQL
STAGE_LOCATIONS_SQL = STAGED_LOCATIONS_SQL
