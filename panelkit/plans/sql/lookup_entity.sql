-- lookup entity: plain-SQL statement of the result (DuckDB).
SELECT * FROM country_panel WHERE country = (SELECT min(country) FROM country_panel)
