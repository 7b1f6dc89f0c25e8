-- Hydrograph per reach and cycle as 18 lead columns.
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
SELECT run_time, feature_id,
  max(discharge) FILTER (WHERE lead_hour = 1) AS discharge_1,
  max(discharge) FILTER (WHERE lead_hour = 2) AS discharge_2,
  max(discharge) FILTER (WHERE lead_hour = 3) AS discharge_3,
  max(discharge) FILTER (WHERE lead_hour = 4) AS discharge_4,
  max(discharge) FILTER (WHERE lead_hour = 5) AS discharge_5,
  max(discharge) FILTER (WHERE lead_hour = 6) AS discharge_6,
  max(discharge) FILTER (WHERE lead_hour = 7) AS discharge_7,
  max(discharge) FILTER (WHERE lead_hour = 8) AS discharge_8,
  max(discharge) FILTER (WHERE lead_hour = 9) AS discharge_9,
  max(discharge) FILTER (WHERE lead_hour = 10) AS discharge_10,
  max(discharge) FILTER (WHERE lead_hour = 11) AS discharge_11,
  max(discharge) FILTER (WHERE lead_hour = 12) AS discharge_12,
  max(discharge) FILTER (WHERE lead_hour = 13) AS discharge_13,
  max(discharge) FILTER (WHERE lead_hour = 14) AS discharge_14,
  max(discharge) FILTER (WHERE lead_hour = 15) AS discharge_15,
  max(discharge) FILTER (WHERE lead_hour = 16) AS discharge_16,
  max(discharge) FILTER (WHERE lead_hour = 17) AS discharge_17,
  max(discharge) FILTER (WHERE lead_hour = 18) AS discharge_18
FROM rows GROUP BY run_time, feature_id
