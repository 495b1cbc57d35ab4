-- drop null keys: plain-SQL statement of the result (DuckDB).
SELECT * FROM indicator_rows WHERE country_name IS NOT NULL
