SELECT pickup_date, sum(gross_revenue) AS gross_revenue, CAST(sum(trip_count) AS BIGINT) AS trip_count, avg(avg_revenue_per_mile) AS avg_revenue_per_mile
FROM daily GROUP BY pickup_date ORDER BY pickup_date
