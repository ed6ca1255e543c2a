SELECT a.pickup_date, a.pickup_borough, a.pickup_zone, CAST(sum(b.trip_count) AS BIGINT) AS trips_7d, sum(b.gross_revenue) AS revenue_7d
FROM daily a JOIN daily b
  ON a.pickup_borough IS NOT DISTINCT FROM b.pickup_borough AND a.pickup_zone IS NOT DISTINCT FROM b.pickup_zone
 AND b.pickup_date BETWEEN a.pickup_date - INTERVAL 6 DAY AND a.pickup_date
GROUP BY a.pickup_date, a.pickup_borough, a.pickup_zone
