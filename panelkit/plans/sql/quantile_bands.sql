-- quantile bands: plain-SQL statement of the result (DuckDB).
WITH cuts AS (
    SELECT quantile_disc(CAST(share_gdp_military AS DOUBLE), 0.33) AS q1,
           quantile_disc(CAST(share_gdp_military AS DOUBLE), 0.66) AS q2
    FROM country_panel
)
SELECT country, share_gdp_military,
       CASE WHEN share_gdp_military IS NULL THEN NULL
            WHEN share_gdp_military < q1 THEN 'low'
            WHEN share_gdp_military < q2 THEN 'medium'
            ELSE 'high' END AS band
FROM country_panel, cuts
