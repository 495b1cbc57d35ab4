-- exclude entities: plain-SQL statement of the result (DuckDB).
SELECT * FROM spending_wide
WHERE country IS NOT NULL AND country NOT IN (SELECT entity FROM excluded_entities)
