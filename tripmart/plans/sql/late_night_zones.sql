SELECT pickup_borough, pickup_zone, CAST(sum(trip_count) AS BIGINT) AS late_night_trips, sum(gross_revenue) AS gross_revenue
FROM hourly WHERE pickup_hour_of_day BETWEEN 0 AND 5 GROUP BY ALL
ORDER BY late_night_trips DESC, pickup_borough ASC NULLS LAST, pickup_zone ASC NULLS LAST LIMIT 20
