-- Elevation statistics of branch-0 cells per watershed.
SELECT huc, count(elevation) AS valid_cells, CAST(count(*) FILTER (WHERE elevation IS NULL) AS BIGINT) AS nodata_cells,
       min(elevation) AS min, max(elevation) AS max, avg(elevation) AS mean, stddev_pop(elevation) AS stddev
FROM terrain_cells WHERE branch_id = 0 GROUP BY huc
