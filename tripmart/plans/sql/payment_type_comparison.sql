SELECT payment_type, count(*) AS trip_count, count(*) / sum(count(*)) OVER () AS trip_share,
    avg(total_amount) AS avg_total_amount, avg(tip_amount) AS avg_tip_amount,
    avg(CASE WHEN tip_amount > 0 THEN 1.0 ELSE 0.0 END) AS tipped_share, avg(tip_pct_of_fare) AS avg_tip_pct_of_fare
FROM fact GROUP BY payment_type
