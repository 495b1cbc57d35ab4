-- train test split: plain-SQL statement of the result (DuckDB).
SELECT country, CASE WHEN (('0x' || substr(md5('42:' || country), 1, 8))::BIGINT % 100) < 70 THEN 'train' ELSE 'test' END AS split
FROM country_panel
