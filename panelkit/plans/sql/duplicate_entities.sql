-- duplicate entities: plain-SQL statement of the result (DuckDB).
WITH names AS (SELECT DISTINCT country_name FROM indicator_rows WHERE country_name IS NOT NULL),
standardized AS (
    SELECT n.country_name AS original_name, coalesce(a.canonical, n.country_name) AS country
    FROM names n LEFT JOIN name_aliases a ON a.variant = n.country_name
),
kept_names AS (
    SELECT * FROM standardized WHERE country NOT IN (SELECT entity FROM excluded_entities)
)
SELECT 'spending' AS source, country AS name, count(*) AS occurrences
FROM spending_wide GROUP BY country HAVING count(*) > 1
UNION ALL
SELECT 'indicators', country, count(DISTINCT original_name)
FROM kept_names GROUP BY country HAVING count(DISTINCT original_name) > 1
UNION ALL
SELECT 'panel', country, count(*) FROM country_panel GROUP BY country HAVING count(*) > 1
