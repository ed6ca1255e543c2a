, zones_staged AS (
    SELECT CAST(LocationID AS BIGINT) AS location_id, Borough AS borough, Zone AS zone, service_zone FROM taxi_zones
),
checks AS (
    SELECT 1 AS o, 'staged_trips' AS model, 'trip_id' AS column_name, 'not_null' AS check_name, count_if(trip_id IS NULL) AS failures FROM staged
    UNION ALL SELECT 2, 'staged_trips', 'pickup_at', 'not_null', count_if(pickup_at IS NULL) FROM staged
    UNION ALL SELECT 3, 'staged_trips', 'dropoff_at', 'not_null', count_if(dropoff_at IS NULL) FROM staged
    UNION ALL SELECT 4, 'staged_trips', 'pickup_location_id', 'not_null', count_if(pickup_location_id IS NULL) FROM staged
    UNION ALL SELECT 5, 'staged_trips', 'dropoff_location_id', 'not_null', count_if(dropoff_location_id IS NULL) FROM staged
    UNION ALL SELECT 6, 'staged_trips', 'payment_type', 'accepted_values',
        count(DISTINCT payment_type) FILTER (WHERE payment_type IS NOT NULL AND payment_type NOT IN (0, 1, 2, 3, 4, 5, 6)) FROM staged
    UNION ALL SELECT 7, 'staged_zones', 'location_id', 'not_null', count_if(location_id IS NULL) FROM zones_staged
    UNION ALL SELECT 8, 'staged_zones', 'borough', 'not_null', count_if(borough IS NULL) FROM zones_staged
    UNION ALL SELECT 9, 'staged_zones', 'zone', 'not_null', count_if(zone IS NULL) FROM zones_staged
    UNION ALL SELECT 10, 'staged_zones', 'location_id', 'unique',
        (SELECT count(*) FROM (SELECT location_id FROM zones_staged WHERE location_id IS NOT NULL GROUP BY location_id HAVING count(*) > 1))
    UNION ALL SELECT 11, 'zone_dimension', 'location_id', 'not_null', count_if(location_id IS NULL) FROM dim
    UNION ALL SELECT 12, 'zone_dimension', 'location_id', 'unique',
        (SELECT count(*) FROM (SELECT location_id FROM dim WHERE location_id IS NOT NULL GROUP BY location_id HAVING count(*) > 1))
    UNION ALL SELECT 13, 'zone_dimension', 'borough', 'accepted_values',
        count(DISTINCT borough) FILTER (WHERE borough IS NOT NULL AND borough NOT IN ('Bronx', 'Brooklyn', 'EWR', 'Manhattan', 'Queens', 'Staten Island', 'Unknown', 'N/A')) FROM dim
    UNION ALL SELECT 14, 'trip_fact', 'trip_id', 'not_null', count_if(trip_id IS NULL) FROM fact
    UNION ALL SELECT 15, 'trip_fact', 'pickup_date', 'not_null', count_if(pickup_date IS NULL) FROM fact
    UNION ALL SELECT 16, 'trip_fact', 'total_amount', 'not_null', count_if(total_amount IS NULL) FROM fact
    UNION ALL SELECT 17, 'trip_fact', 'pickup_location_id', 'not_null', count_if(pickup_location_id IS NULL) FROM fact
    UNION ALL SELECT 18, 'trip_fact', 'dropoff_location_id', 'not_null', count_if(dropoff_location_id IS NULL) FROM fact
    UNION ALL SELECT 19, 'trip_fact', 'trip_id', 'unique',
        (SELECT count(*) FROM (SELECT trip_id FROM fact WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING count(*) > 1))
    UNION ALL SELECT 20, 'trip_fact', 'pickup_location_id', 'relationships',
        count_if(pickup_location_id IS NOT NULL AND pickup_location_id NOT IN (SELECT location_id FROM dim)) FROM fact
    UNION ALL SELECT 21, 'trip_fact', 'dropoff_location_id', 'relationships',
        count_if(dropoff_location_id IS NOT NULL AND dropoff_location_id NOT IN (SELECT location_id FROM dim)) FROM fact
    UNION ALL SELECT 22, 'daily_revenue', 'pickup_date', 'not_null', count_if(pickup_date IS NULL) FROM daily
    UNION ALL SELECT 23, 'daily_revenue', 'trip_count', 'not_null', count_if(trip_count IS NULL) FROM daily
    UNION ALL SELECT 24, 'hourly_demand', 'pickup_hour', 'not_null', count_if(pickup_hour IS NULL) FROM hourly
    UNION ALL SELECT 25, 'hourly_demand', 'pickup_location_id', 'not_null', count_if(pickup_location_id IS NULL) FROM hourly
    UNION ALL SELECT 26, 'hourly_demand', 'trip_count', 'not_null', count_if(trip_count IS NULL) FROM hourly
)
SELECT model, column_name, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed
FROM checks ORDER BY o
