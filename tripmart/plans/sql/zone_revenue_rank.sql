SELECT pickup_borough, pickup_zone, sum(gross_revenue) AS gross_revenue, CAST(sum(trip_count) AS BIGINT) AS trip_count,
    CAST(rank() OVER (ORDER BY round(sum(gross_revenue), 6) DESC NULLS LAST) AS INTEGER) AS revenue_rank,
    CAST(rank() OVER (PARTITION BY pickup_borough ORDER BY round(sum(gross_revenue), 6) DESC NULLS LAST) AS INTEGER) AS borough_rank
FROM daily GROUP BY pickup_borough, pickup_zone
