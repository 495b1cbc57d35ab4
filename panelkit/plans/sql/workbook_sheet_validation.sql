-- workbook sheet validation: plain-SQL statement of the result (DuckDB).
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
expected AS (
    SELECT w.workbook, s.sheet
    FROM (SELECT DISTINCT workbook FROM sheet_cells) w
    CROSS JOIN (SELECT unnest(['Constant (2023) US$', 'Current US$', 'Share of GDP', 'Per capita', 'Share of Govt. spending']) AS sheet) s
),
stats AS (
    SELECT n.workbook, n.sheet, count(*) AS stored_rows,
           count(*) FILTER (WHERE n.row_idx > h.header_idx) AS body_rows,
           count(*) FILTER (WHERE n.row_idx > h.header_idx AND n.cells[1] IS NOT NULL
                                  AND n.cells[h.header_width] IS NOT NULL) AS usable_rows
    FROM named n LEFT JOIN headers h ON h.workbook = n.workbook AND h.sheet = n.sheet
    GROUP BY n.workbook, n.sheet
)
SELECT e.workbook, e.sheet,
       coalesce(st.stored_rows, 0) > 0 AS present,
       h.header_idx,
       coalesce(st.body_rows, 0) AS body_rows,
       coalesce(st.usable_rows, 0) AS usable_rows,
       coalesce(st.stored_rows, 0) > 0 AND h.header_idx IS NOT NULL AS ok
FROM expected e
LEFT JOIN stats st ON st.workbook = e.workbook AND st.sheet = e.sheet
LEFT JOIN headers h ON h.workbook = e.workbook AND h.sheet = e.sheet
