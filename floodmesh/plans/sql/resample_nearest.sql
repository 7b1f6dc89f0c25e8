-- Nearest-cell resample onto a grid three times coarser.
SELECT t.huc, CAST((t.row - 1) // 3 AS INTEGER) AS row, CAST((t.col - 1) // 3 AS INTEGER) AS col, t.elevation
FROM terrain_cells t JOIN watersheds w USING (huc)
WHERE t.branch_id = 0 AND t.elevation IS NOT NULL AND t.row % 3 = 1 AND t.col % 3 = 1
  AND (t.row - 1) // 3 < w.n_rows // 3 AND (t.col - 1) // 3 < w.n_cols // 3
