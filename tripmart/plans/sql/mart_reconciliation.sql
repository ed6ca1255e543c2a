, f AS (SELECT CAST(count(*) AS DOUBLE) AS trips, sum(total_amount) AS rev FROM fact),
d AS (SELECT CAST(sum(trip_count) AS DOUBLE) AS trips, sum(gross_revenue) AS rev FROM daily),
h AS (SELECT CAST(sum(trip_count) AS DOUBLE) AS trips, sum(gross_revenue) AS rev FROM hourly)
SELECT 'daily_trips' AS check_name, f.trips AS fact_value, d.trips AS mart_value, f.trips = d.trips AS matches FROM f, d
UNION ALL SELECT 'hourly_trips', f.trips, h.trips, f.trips = h.trips FROM f, h
UNION ALL SELECT 'daily_revenue', f.rev, d.rev, abs(f.rev - d.rev) <= 1e-9 * greatest(abs(f.rev), abs(d.rev)) FROM f, d
UNION ALL SELECT 'hourly_revenue', f.rev, h.rev, abs(f.rev - h.rev) <= 1e-9 * greatest(abs(f.rev), abs(h.rev)) FROM f, h
