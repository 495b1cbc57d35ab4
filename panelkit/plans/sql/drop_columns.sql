-- drop columns: plain-SQL statement of the result (DuckDB).
SELECT extract_id, line_no, extracted_at, country_name, series_name, yr2023 FROM indicator_rows
