, legs AS (
    SELECT 'from' AS direction, f.pickup_zone AS airport_zone, f.dropoff_borough AS other_borough, f.* FROM fact f
    WHERE f.pickup_zone IN (SELECT zone FROM dim WHERE is_airport)
    UNION ALL
    SELECT 'to', f.dropoff_zone, f.pickup_borough, f.* FROM fact f
    WHERE f.dropoff_zone IN (SELECT zone FROM dim WHERE is_airport)
)
SELECT direction, airport_zone, other_borough, count(*) AS trips, sum(total_amount) AS gross_revenue,
    avg(trip_duration_minutes) AS avg_trip_duration_minutes, avg(trip_distance) AS avg_trip_distance
FROM legs GROUP BY direction, airport_zone, other_borough
