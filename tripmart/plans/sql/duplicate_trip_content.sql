SELECT min(trip_id) AS first_trip_id, count(*) AS copies, pickup_at, dropoff_at, pickup_location_id, total_amount
FROM fact
GROUP BY vendor_id, pickup_at, dropoff_at, passenger_count, trip_distance, rate_code_id, payment_type,
    pickup_location_id, dropoff_location_id, fare_amount, extra_amount, mta_tax, tip_amount, tolls_amount,
    improvement_surcharge, total_amount, congestion_surcharge, airport_fee
HAVING count(*) >= 2
