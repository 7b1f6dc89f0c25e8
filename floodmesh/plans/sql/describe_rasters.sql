-- Grid properties and cell counts per watershed.
SELECT w.huc, w.epsg, w.dx, w.dy, w.n_cols AS width, w.n_rows AS height, w.x0 AS west, w.x0 + w.n_cols * w.dx AS east,
       w.y0 AS north, w.y0 - w.n_rows * w.dy AS south,
       CAST(coalesce(c.cells, 0) AS BIGINT) AS cells, CAST(coalesce(c.outside, 0) AS BIGINT) AS outside,
       CAST(coalesce(c.branches, 0) AS INTEGER) AS branches
FROM watersheds w LEFT JOIN (
  SELECT t.huc, count(DISTINCT (t.row, t.col)) AS cells,
         count(*) FILTER (WHERE t.row < 0 OR t.row >= w2.n_rows OR t.col < 0 OR t.col >= w2.n_cols) AS outside,
         count(DISTINCT t.branch_id) AS branches
  FROM terrain_cells t JOIN watersheds w2 USING (huc) GROUP BY t.huc) c USING (huc)
