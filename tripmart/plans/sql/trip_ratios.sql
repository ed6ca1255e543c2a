SELECT trip_id, loaded_at, tip_amount / nullif(fare_amount, 0) AS tip_pct_of_fare, total_amount / nullif(trip_distance, 0) AS revenue_per_mile
FROM staged
