SELECT pickup_date, vendor_id, count(*) AS trips, sum(total_amount) AS gross_revenue, avg(trip_distance) AS avg_trip_distance
FROM fact GROUP BY ALL
