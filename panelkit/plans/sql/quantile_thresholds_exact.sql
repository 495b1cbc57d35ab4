-- quantile thresholds exact: plain-SQL statement of the result (DuckDB).
WITH cuts AS (
    SELECT quantile_disc(CAST(share_gdp_military AS DOUBLE), 0.33) AS q1,
           quantile_disc(CAST(share_gdp_military AS DOUBLE), 0.66) AS q2
    FROM country_panel
)
SELECT 0.33::DOUBLE AS p, q1 AS threshold FROM cuts
UNION ALL
SELECT 0.66::DOUBLE, q2 FROM cuts
