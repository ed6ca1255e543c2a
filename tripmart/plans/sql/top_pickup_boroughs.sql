SELECT pickup_borough, count(*) AS trip_count, round(sum(total_amount), 2) AS gross_revenue
FROM fact GROUP BY ALL ORDER BY trip_count DESC, pickup_borough ASC NULLS LAST LIMIT 5
