SELECT pickup_hour_of_day, CAST(sum(trip_count) AS BIGINT) AS trip_count, CAST(sum(airport_trip_count) AS BIGINT) AS airport_trip_count,
    round(100.0 * sum(airport_trip_count) / nullif(sum(trip_count), 0), 2) AS airport_trip_pct
FROM hourly GROUP BY ALL ORDER BY pickup_hour_of_day
