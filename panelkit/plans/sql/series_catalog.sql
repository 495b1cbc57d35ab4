-- series catalog: plain-SQL statement of the result (DuckDB).
SELECT series_name, series_code, count(*) AS rows,
       count(DISTINCT country_name) AS territories,
       count(*) FILTER (WHERE yr2023 IS NOT NULL AND yr2023 NOT IN ('..', '...')) AS valued_rows
FROM indicator_rows
GROUP BY series_name, series_code
