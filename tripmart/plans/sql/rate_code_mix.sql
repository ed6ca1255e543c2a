SELECT rate_code_id, count(*) AS trips, count(*) / sum(count(*)) OVER () AS trip_share,
    avg(total_amount) AS avg_total_amount, avg(trip_distance) AS avg_trip_distance
FROM fact GROUP BY rate_code_id
