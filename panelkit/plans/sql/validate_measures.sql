-- validate measures: plain-SQL statement of the result (DuckDB).
WITH cells AS (
    SELECT country, 'constant_2023_usd' AS "column", constant_2023_usd AS raw FROM spending_wide
    UNION ALL
    SELECT country, 'current_usd' AS "column", current_usd AS raw FROM spending_wide
    UNION ALL
    SELECT country, 'share_of_gdp' AS "column", share_of_gdp AS raw FROM spending_wide
    UNION ALL
    SELECT country, 'per_capita' AS "column", per_capita AS raw FROM spending_wide
    UNION ALL
    SELECT country, 'share_of_govt_spending' AS "column", share_of_govt_spending AS raw FROM spending_wide
)
SELECT country, "column", raw FROM cells
WHERE raw IS NOT NULL AND raw NOT IN ('..', '...', '0', '1') AND NOT regexp_full_match(raw, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
