-- select columns: plain-SQL statement of the result (DuckDB).
SELECT country, per_capita_military, share_gdp_military FROM country_panel
