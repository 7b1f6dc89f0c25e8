-- Reach list per watershed with a zero-based index by feature_id.
SELECT huc, CAST(row_number() OVER (PARTITION BY huc ORDER BY feature_id) - 1 AS INTEGER) AS idx, feature_id
FROM (SELECT DISTINCT huc, feature_id FROM rating_curves)
