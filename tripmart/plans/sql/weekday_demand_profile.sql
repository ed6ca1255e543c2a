SELECT pickup_day_name, count(*) AS trips, count(DISTINCT pickup_date) AS active_days,
    count(*) / count(DISTINCT pickup_date) AS avg_trips_per_day, sum(total_amount) AS gross_revenue
FROM fact GROUP BY pickup_day_name
