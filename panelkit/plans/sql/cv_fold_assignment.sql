-- cv fold assignment: plain-SQL statement of the result (DuckDB).
SELECT country, CAST((('0x' || substr(md5('42:fold:' || country), 1, 8))::BIGINT % 3) AS INTEGER) AS fold
FROM country_panel
WHERE (('0x' || substr(md5('42:' || country), 1, 8))::BIGINT % 100) < 70
