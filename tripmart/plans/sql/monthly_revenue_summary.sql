SELECT strftime(pickup_date, '%Y-%m') AS pickup_month, pickup_borough, count(*) AS trips, sum(total_amount) AS gross_revenue,
    sum(fare_amount) AS fare_revenue, sum(tip_amount) AS tip_revenue, avg(total_amount) AS avg_total_amount
FROM fact GROUP BY ALL
