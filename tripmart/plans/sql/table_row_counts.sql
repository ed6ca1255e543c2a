SELECT 'raw_yellow_taxi_trips' AS metric, CAST(count(*) AS VARCHAR) AS value FROM typed
UNION ALL SELECT 'fct_taxi_trips', CAST(count(*) AS VARCHAR) FROM fact
UNION ALL SELECT 'mart_daily_revenue', CAST(count(*) AS VARCHAR) FROM daily
UNION ALL SELECT 'agg_hourly_zone_demand', CAST(count(*) AS VARCHAR) FROM hourly
