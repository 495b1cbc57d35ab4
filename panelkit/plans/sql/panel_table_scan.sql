-- panel table scan: plain-SQL statement of the result (DuckDB).
SELECT * FROM country_panel
