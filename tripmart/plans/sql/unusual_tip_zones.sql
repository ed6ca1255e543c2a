, card AS (SELECT * FROM fact WHERE payment_type = 1 AND tip_pct_of_fare IS NOT NULL),
overall AS (SELECT avg(tip_pct_of_fare) AS overall_tip_pct FROM card)
SELECT pickup_borough, pickup_zone, count(*) AS card_trips, avg(tip_pct_of_fare) AS avg_tip_pct_of_fare,
    any_value(overall_tip_pct) AS overall_tip_pct, avg(tip_pct_of_fare) / nullif(any_value(overall_tip_pct), 0) AS tip_lift
FROM card, overall GROUP BY pickup_borough, pickup_zone HAVING count(*) >= 100
ORDER BY avg_tip_pct_of_fare DESC, pickup_borough ASC NULLS LAST, pickup_zone ASC NULLS LAST LIMIT 20
