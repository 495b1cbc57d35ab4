-- extract validation: plain-SQL statement of the result (DuckDB).
WITH d AS (
    SELECT extract_id, count(*) AS distinct_rows
    FROM (SELECT DISTINCT * FROM indicator_rows) t GROUP BY extract_id
)
SELECT r.extract_id,
       count(*) AS rows,
       count(*) - any_value(d.distinct_rows) AS repeated_rows,
       count(*) FILTER (WHERE country_name IS NULL AND country_code IS NULL AND series_name IS NULL
                        AND series_code IS NULL AND yr2023 IS NULL) AS blank_rows,
       count(*) FILTER (WHERE country_name IS NOT NULL AND series_name IS NULL) AS footer_rows,
       count(*) FILTER (WHERE series_name IS NOT NULL AND (yr2023 IS NULL OR yr2023 IN ('..', '...'))) AS missing_values,
       count(*) FILTER (WHERE country_name = 'All Territories') AS hot_rows,
       min(extracted_at) AS first_extracted_at
FROM indicator_rows r JOIN d ON d.extract_id = r.extract_id
GROUP BY r.extract_id
