SELECT strftime(pickup_date, '%Y-%m') AS pickup_month, pickup_borough,
    CAST(count_if(payment_type = 1) AS BIGINT) AS card_trips,
    CAST(count_if(payment_type = 2) AS BIGINT) AS cash_trips,
    avg(CASE WHEN payment_type = 1 THEN fare_amount END) AS card_avg_fare,
    avg(CASE WHEN payment_type = 2 THEN fare_amount END) AS cash_avg_fare,
    avg(CASE WHEN payment_type = 1 THEN tip_pct_of_fare END) AS card_avg_tip_pct_of_fare,
    avg(CASE WHEN payment_type = 2 THEN tip_pct_of_fare END) AS cash_avg_tip_pct_of_fare
FROM fact WHERE payment_type IN (1, 2)
GROUP BY ALL
