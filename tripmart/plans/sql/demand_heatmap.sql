SELECT pickup_day_name, pickup_hour_of_day, CAST(sum(trip_count) AS BIGINT) AS trip_count FROM hourly GROUP BY ALL
