-- consolidate workbooks: plain-SQL statement of the result (DuckDB).
WITH named AS (
    SELECT * FROM sheet_cells WHERE sheet IN ('Constant (2023) US$', 'Current US$', 'Share of GDP', 'Per capita', 'Share of Govt. spending')
),
headers AS (
    SELECT n.workbook, n.sheet, n.row_idx AS header_idx, CAST(len(n.cells) AS INTEGER) AS header_width
    FROM named n
    JOIN (SELECT workbook, sheet, min(row_idx) AS first_idx FROM named
          WHERE list_contains(cells, 'Country') GROUP BY workbook, sheet) f
      ON f.workbook = n.workbook AND f.sheet = n.sheet AND f.first_idx = n.row_idx
),
body AS (
    SELECT n.workbook, n.sheet, n.row_idx, n.cells[1] AS key, n.sheet AS measure_name,
           n.cells[h.header_width] AS measure
    FROM named n JOIN headers h ON h.workbook = n.workbook AND h.sheet = n.sheet
    WHERE n.row_idx > h.header_idx
),
usable AS (SELECT * FROM body WHERE key IS NOT NULL AND measure IS NOT NULL),
s1 AS (SELECT workbook, key, measure AS constant_2023_usd FROM usable WHERE sheet = 'Constant (2023) US$'),
s2 AS (SELECT workbook, key, measure AS current_usd FROM usable WHERE sheet = 'Current US$'),
s3 AS (SELECT workbook, key, measure AS share_of_gdp FROM usable WHERE sheet = 'Share of GDP'),
s4 AS (SELECT workbook, key, measure AS per_capita FROM usable WHERE sheet = 'Per capita'),
s5 AS (SELECT workbook, key, measure AS share_of_govt_spending FROM usable WHERE sheet = 'Share of Govt. spending'),
m12 AS (SELECT coalesce(s1.workbook, s2.workbook) AS workbook, coalesce(s1.key, s2.key) AS key,
               constant_2023_usd, current_usd
        FROM s1 FULL OUTER JOIN s2 ON s1.workbook = s2.workbook AND s1.key = s2.key),
m123 AS (SELECT coalesce(m.workbook, s3.workbook) AS workbook, coalesce(m.key, s3.key) AS key,
                constant_2023_usd, current_usd, share_of_gdp
         FROM m12 m FULL OUTER JOIN s3 ON m.workbook = s3.workbook AND m.key = s3.key),
m1234 AS (SELECT coalesce(m.workbook, s4.workbook) AS workbook, coalesce(m.key, s4.key) AS key,
                 constant_2023_usd, current_usd, share_of_gdp, per_capita
          FROM m123 m FULL OUTER JOIN s4 ON m.workbook = s4.workbook AND m.key = s4.key)
SELECT coalesce(m.workbook, s5.workbook) AS workbook, coalesce(m.key, s5.key) AS country,
       constant_2023_usd, current_usd, share_of_gdp, per_capita, share_of_govt_spending
FROM m1234 m FULL OUTER JOIN s5 ON m.workbook = s5.workbook AND m.key = s5.key
