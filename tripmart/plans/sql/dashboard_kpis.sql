SELECT count(*) AS trip_count, round(sum(total_amount), 2) AS gross_revenue, round(avg(total_amount), 2) AS avg_fare,
    round(avg(trip_distance), 2) AS avg_distance, round(100.0 * avg(CASE WHEN is_airport_trip THEN 1 ELSE 0 END), 2) AS airport_trip_pct
FROM fact
