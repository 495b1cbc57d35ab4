-- sheet grid scan: plain-SQL statement of the result (DuckDB).
SELECT workbook, sheet, row_idx, cells FROM sheet_cells WHERE sheet IN ('Constant (2023) US$', 'Current US$', 'Share of GDP', 'Per capita', 'Share of Govt. spending')
