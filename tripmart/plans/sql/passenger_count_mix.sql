SELECT passenger_count, count(*) AS trips, count(*) / sum(count(*)) OVER () AS trip_share, avg(total_amount) AS avg_total_amount
FROM fact GROUP BY passenger_count
