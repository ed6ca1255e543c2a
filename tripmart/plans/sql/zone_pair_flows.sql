SELECT pickup_location_id, dropoff_location_id, count(*) AS trips, sum(total_amount) AS gross_revenue,
    avg(trip_distance) AS avg_trip_distance, avg(trip_duration_minutes) AS avg_trip_duration_minutes
FROM fact GROUP BY ALL
