SELECT pickup_borough, pickup_zone, sum(gross_revenue) AS gross_revenue, CAST(sum(trip_count) AS BIGINT) AS trip_count,
    sum(gross_revenue) / nullif(sum(trip_count), 0) AS revenue_per_trip
FROM daily GROUP BY ALL
ORDER BY round(sum(gross_revenue), 6) DESC NULLS LAST, pickup_borough ASC NULLS LAST, pickup_zone ASC NULLS LAST LIMIT 20
