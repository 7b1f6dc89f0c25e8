-- Depth classes (operational breaks) of the merged depth raster.
WITH raw AS (
  SELECT source_file, feature_id, streamflow, ingested_at,
         regexp_extract(source_file, '(?:^|/)nwm\.(\d{8})/short_range/nwm\.t(\d{2})z\.short_range\.channel_rt\.f(\d{3})\.conus\.nc$', ['d', 'h', 'l']) AS m
  FROM flow_forecast
), rows AS (
  SELECT strptime(m.d || m.h, '%Y%m%d%H') AS run_time,
         CAST(m.l AS INTEGER) AS lead_hour,
         strptime(m.d || m.h, '%Y%m%d%H') + to_hours(CAST(m.l AS INTEGER)) AS valid_time,
         feature_id,
         CASE WHEN isnan(streamflow) THEN NULL ELSE streamflow END AS discharge,
         ingested_at
  FROM raw WHERE m.d <> ''
)
, peaks AS (SELECT run_time, feature_id, max(discharge) AS q FROM rows GROUP BY ALL HAVING max(discharge) IS NOT NULL)
, fids AS (SELECT huc, branch_id, hydro_id, min(feature_id) AS feature_id FROM rating_curves WHERE discharge IS NOT NULL GROUP BY ALL)
, pts AS (SELECT DISTINCT huc, branch_id, hydro_id, discharge, stage FROM rating_curves WHERE discharge IS NOT NULL)
, seq AS (SELECT *, lead(discharge) OVER w AS q2, lead(stage) OVER w AS s2, row_number() OVER w AS i
          FROM pts WINDOW w AS (PARTITION BY huc, branch_id, hydro_id ORDER BY discharge, stage))
, segs AS (
    SELECT huc, branch_id, hydro_id, discharge AS q_lo, q2 AS q_hi, stage AS s_lo, s2 AS s_hi, 0 AS clamped FROM seq WHERE q2 > discharge
    UNION ALL SELECT huc, branch_id, hydro_id, discharge, NULL, stage, stage, 1 FROM seq WHERE q2 IS NULL
    UNION ALL SELECT huc, branch_id, hydro_id, NULL, discharge, stage, stage, 1 FROM seq WHERE i = 1)
, stages AS (
    SELECT p.run_time, s.huc, s.branch_id, s.hydro_id, f.feature_id, p.q AS discharge,
           CASE WHEN s.clamped = 1 THEN s.s_lo ELSE s.s_lo + (p.q - s.q_lo) / (s.q_hi - s.q_lo) * (s.s_hi - s.s_lo) END AS stage,
           s.clamped
    FROM segs s JOIN fids f USING (huc, branch_id, hydro_id)
    JOIN peaks p ON p.feature_id = f.feature_id AND (s.q_lo IS NULL OR p.q >= s.q_lo) AND (s.q_hi IS NULL OR p.q < s.q_hi))
, depths AS (
    SELECT st.run_time, t.huc, t.branch_id, t.row, t.col, t.hydro_id, st.stage - t.hand AS depth
    FROM terrain_cells t JOIN stages st USING (huc, branch_id, hydro_id)
    WHERE t.hand IS NOT NULL AND st.stage - t.hand > 0)
, mosaic AS (SELECT run_time, huc, row, col, max(depth) AS depth, CAST(count(DISTINCT branch_id) AS INTEGER) AS n_branches FROM depths GROUP BY ALL)
SELECT run_time, huc, row, col,
       CAST((depth > 0.01)::INT + (depth > 0.4)::INT + (depth > 0.8)::INT + (depth > 1.8)::INT AS INTEGER) AS depth_class
FROM mosaic
