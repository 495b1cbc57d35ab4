-- detect header row: plain-SQL statement of the result (DuckDB).
WITH named AS (
    SELECT * FROM sheet_cells WHERE sheet IN ('Constant (2023) US$', 'Current US$', 'Share of GDP', 'Per capita', 'Share of Govt. spending')
),
headers AS (
    SELECT n.workbook, n.sheet, n.row_idx AS header_idx, CAST(len(n.cells) AS INTEGER) AS header_width
    FROM named n
    JOIN (SELECT workbook, sheet, min(row_idx) AS first_idx FROM named
          WHERE list_contains(cells, 'Country') GROUP BY workbook, sheet) f
      ON f.workbook = n.workbook AND f.sheet = n.sheet AND f.first_idx = n.row_idx
)
SELECT workbook, sheet, header_idx, header_width FROM headers
