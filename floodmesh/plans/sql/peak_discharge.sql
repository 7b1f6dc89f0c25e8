-- Peak valid flow per (run_time, feature_id).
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
SELECT run_time, feature_id, max(discharge) AS discharge FROM rows GROUP BY run_time, feature_id
