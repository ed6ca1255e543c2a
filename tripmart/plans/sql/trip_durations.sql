SELECT trip_id, loaded_at, pickup_at, dropoff_at, CAST(date_diff('minute', pickup_at, dropoff_at) AS BIGINT) AS trip_duration_minutes
FROM staged
