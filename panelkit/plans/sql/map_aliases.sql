-- map aliases: plain-SQL statement of the result (DuckDB).
SELECT r.extract_id, r.line_no, r.extracted_at,
       coalesce(a.canonical, r.country_name) AS country_name,
       r.country_code, r.series_name, r.series_code, r.yr2023
FROM indicator_rows r LEFT JOIN name_aliases a ON a.variant = r.country_name
