SELECT pickup_borough, pickup_zone, CAST(sum(trip_count) AS BIGINT) AS trip_count, round(sum(gross_revenue), 2) AS gross_revenue
FROM hourly GROUP BY ALL
ORDER BY trip_count DESC, pickup_borough ASC NULLS LAST, pickup_zone ASC NULLS LAST LIMIT 20
