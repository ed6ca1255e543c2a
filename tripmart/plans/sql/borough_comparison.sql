SELECT pickup_borough, count(*) AS trip_count, avg(fare_amount) AS avg_fare_amount, avg(total_amount) AS avg_total_amount,
    avg(tip_pct_of_fare) AS avg_tip_pct_of_fare, avg(trip_duration_minutes) AS avg_trip_duration_minutes, avg(trip_distance) AS avg_trip_distance
FROM fact GROUP BY ALL
