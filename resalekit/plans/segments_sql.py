"""Reference SQL (DuckDB dialect) for misspelt streets: every pair is compared."""

from resalekit.plans.staging_sql import STAGED_LOCATIONS_SQL, STAGED_SALES_SQL

MISSPELT_STREETS_SQL = f"""
WITH located AS (
    SELECT street_name AS located_street, avg(latitude) AS latitude, avg(longitude) AS longitude
    FROM ({STAGED_LOCATIONS_SQL})
    WHERE street_name IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1
),
missing AS (
    SELECT street_name, count(*) AS transaction_count FROM ({STAGED_SALES_SQL})
    WHERE street_name IS NOT NULL AND street_name NOT IN (SELECT located_street FROM located) GROUP BY 1
),
near AS (
    SELECT street_name, located_street, levenshtein(street_name, located_street) AS edits
    FROM missing JOIN located
    ON regexp_replace(street_name, '[^0-9]', '', 'g') = regexp_replace(located_street, '[^0-9]', '', 'g')
),
best AS (
    SELECT * FROM near WHERE edits <= 2
    QUALIFY row_number() OVER (PARTITION BY street_name ORDER BY edits, located_street) = 1
)
SELECT street_name, transaction_count, located_street, CAST(edits AS INTEGER) AS edits, latitude, longitude
FROM missing LEFT JOIN best USING (street_name) LEFT JOIN located USING (located_street)
"""
