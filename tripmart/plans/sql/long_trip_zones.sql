SELECT pickup_borough, pickup_zone, count(*) AS trip_count, CAST(count_if(trip_duration_minutes > 60) AS BIGINT) AS long_trips,
    count_if(trip_duration_minutes > 60) / count(*) AS long_share, avg(trip_duration_minutes) AS avg_trip_duration_minutes
FROM fact GROUP BY ALL HAVING count(*) >= 100
ORDER BY long_share DESC, pickup_borough ASC NULLS LAST, pickup_zone ASC NULLS LAST LIMIT 20
