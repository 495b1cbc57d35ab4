-- preview: plain-SQL statement of the result (DuckDB).
SELECT CAST(row_number() OVER (ORDER BY per_capita_military DESC, country) AS INTEGER) AS position,
       country, per_capita_military
FROM country_panel
ORDER BY per_capita_military DESC, country
LIMIT 5
