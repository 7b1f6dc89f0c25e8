-- Minimum valid elevation within radius 2 cells of each valid cell.
WITH d AS (SELECT huc, row, col, elevation FROM terrain_cells WHERE branch_id = 0 AND elevation IS NOT NULL),
o AS (SELECT dr, dc FROM range(-2, 3) a(dr), range(-2, 3) b(dc) WHERE dr * dr + dc * dc <= 4)
SELECT t.huc, t.row, t.col, min(n.elevation) AS value
FROM d t, o JOIN d n ON n.huc = t.huc AND n.row = t.row + o.dr AND n.col = t.col + o.dc
GROUP BY t.huc, t.row, t.col
