"""Reference SQL (DuckDB dialect) for the staged sales and staged locations.

Used by the tests as an independent statement of the staging rules; the other
reference queries build on these two subqueries.
"""

from resalekit.functions.text import UNICODE_WHITESPACE

# The Unicode whitespace set written as DuckDB chr() calls.
WHITESPACE_SQL = " || ".join(f"chr({ord(c)})" for c in UNICODE_WHITESPACE)


def _trim(col: str) -> str:
    return f"trim({col}, {WHITESPACE_SQL})"


def _decimal(col: str) -> str:
    t = _trim(col)
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') "
        f"AND NOT isinf(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END"
    )


def _whole(col: str) -> str:
    t = _trim(col)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END"


STAGED_SALES_SQL = f"""
SELECT CAST(strptime(month, '%Y-%m') AS DATE) AS month,
       upper({_trim('town')}) AS town,
       upper({_trim('flat_type')}) AS flat_type,
       {_trim('block')} AS block,
       upper({_trim('street_name')}) AS street_name,
       {_trim('storey_range')} AS storey_range,
       {_decimal('floor_area_sqm')} AS floor_area_sqm,
       upper({_trim('flat_model')}) AS flat_model,
       {_whole('lease_commence_date')} AS lease_commence_date,
       {_trim('remaining_lease')} AS remaining_lease,
       {_decimal('resale_price')} AS resale_price,
       ingested_at
FROM resale_raw
WHERE month IS NOT NULL AND resale_price IS NOT NULL
"""

STAGED_LOCATIONS_SQL = f"""
SELECT upper({_trim('street_name')}) AS street_name, latitude, longitude, geocode_status, geocoded_at
FROM street_locations
WHERE geocode_status = 'OK'
"""


def round_half_away_sql(expr: str, digits: int) -> str:
    """Half-away-from-zero rounding of a double, as the Spark side does it."""
    scale = 10**digits
    return f"(sign({expr}) * floor(abs({expr}) * {scale} + 0.5) / {scale} + 0.0)"


def round_ratio_sql(num: str, den: str, digits: int, factor: int = 1, decimals: int = 4) -> str:
    """num / den * factor rounded half away from zero in exact integer arithmetic."""
    a = f"(CAST(round(({num}) * {10**decimals}) AS HUGEINT) * {factor * 10**digits})"
    b = f"CAST(round(({den}) * {10**decimals}) AS HUGEINT)"
    return (
        f"(CASE WHEN {b} <> 0 THEN sign({a}) * sign({b}) * CAST((2 * abs({a}) + abs({b})) // (2 * abs({b})) AS DOUBLE) "
        f"/ {10**digits} + 0.0 END)"
    )


def exact_mean_sql(col: str, digits: int) -> str:
    """Mean of a double column rounded half away from zero on the exact decimal sum."""
    s = f"CAST(sum(CAST({col} AS DECIMAL(24,6))) * 1000000 AS HUGEINT)"
    n = f"count({col})"
    den = f"({n} * CAST(1000000 AS HUGEINT))"
    num = f"(abs({s}) * {10**digits})"
    return (
        f"(CASE WHEN {n} > 0 THEN sign({s}) * CAST((2 * {num} + {den}) // (2 * {den}) AS DOUBLE) "
        f"/ {10**digits} + 0.0 END)"
    )


def lower_median_sql(col: str) -> str:
    """Value at position ceil(n/2) of the ascending non-NULL values."""
    return f"quantile_disc({col}, 0.5)"
