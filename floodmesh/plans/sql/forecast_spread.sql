-- Spread of the flows of all runs covering each valid hour, per reach.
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
, flows AS (SELECT run_time, valid_time, feature_id, max(discharge) AS q FROM rows WHERE discharge IS NOT NULL GROUP BY ALL)
SELECT feature_id, valid_time, CAST(count(*) AS INTEGER) AS runs, min(q) AS min_flow, max(q) AS max_flow, avg(q) AS mean_flow,
       arg_max(q, run_time) AS latest, max(run_time) AS latest_run_time
FROM flows GROUP BY feature_id, valid_time
