-- Travel cost per valid branch-0 cell.
SELECT huc, row, col, CASE WHEN elevation <= 0 THEN 1000 ELSE 1 END AS cost
FROM terrain_cells WHERE branch_id = 0 AND elevation IS NOT NULL
