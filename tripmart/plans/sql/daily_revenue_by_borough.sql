SELECT pickup_date, pickup_borough, CAST(sum(trip_count) AS BIGINT) AS trip_count, CAST(sum(airport_trip_count) AS BIGINT) AS airport_trip_count,
    sum(gross_revenue) AS gross_revenue, sum(fare_revenue) AS fare_revenue, sum(tip_revenue) AS tip_revenue
FROM daily GROUP BY ALL
