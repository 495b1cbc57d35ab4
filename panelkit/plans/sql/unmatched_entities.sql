-- unmatched entities: plain-SQL statement of the result (DuckDB).
WITH names AS (SELECT DISTINCT country_name FROM indicator_rows WHERE country_name IS NOT NULL),
standardized AS (
    SELECT n.country_name AS original_name, coalesce(a.canonical, n.country_name) AS country
    FROM names n LEFT JOIN name_aliases a ON a.variant = n.country_name
),
kept_names AS (
    SELECT * FROM standardized WHERE country NOT IN (SELECT entity FROM excluded_entities)
)
SELECT country, count(*) AS spending_rows
FROM spending_wide
WHERE country NOT IN (SELECT entity FROM excluded_entities)
  AND country NOT IN (SELECT country FROM kept_names)
GROUP BY country
