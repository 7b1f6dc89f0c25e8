-- Lead of the highest flow per reach and cycle (smallest lead on ties).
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
, leads AS (SELECT run_time, feature_id, lead_hour, max(discharge) AS q FROM rows WHERE discharge IS NOT NULL GROUP BY ALL)
, ranked AS (SELECT *, row_number() OVER (PARTITION BY run_time, feature_id ORDER BY q DESC, lead_hour) AS rn,
                    max(lead_hour) OVER (PARTITION BY run_time, feature_id) AS last_lead FROM leads)
SELECT run_time, feature_id, lead_hour AS peak_lead, run_time + to_hours(lead_hour) AS valid_time, q AS discharge,
       CASE WHEN lead_hour = last_lead THEN 1 ELSE 0 END AS rising
FROM ranked WHERE rn = 1
