-- index labels: plain-SQL statement of the result (DuckDB).
WITH cuts AS (
    SELECT quantile_disc(CAST(share_gdp_military AS DOUBLE), 0.33) AS q1,
           quantile_disc(CAST(share_gdp_military AS DOUBLE), 0.66) AS q2
    FROM country_panel
),
banded AS (
    SELECT CASE WHEN share_gdp_military < q1 THEN 'low'
                WHEN share_gdp_military < q2 THEN 'medium'
                ELSE 'high' END AS band
    FROM country_panel, cuts
    WHERE (('0x' || substr(md5('42:' || country), 1, 8))::BIGINT % 100) < 70
),
counts AS (SELECT band, count(*) AS frequency FROM banded GROUP BY band)
SELECT band, CAST(row_number() OVER (ORDER BY frequency DESC, band) - 1 AS DOUBLE) AS label_index, frequency
FROM counts
