SELECT trip_id, loaded_at, pickup_at, date_trunc('hour', pickup_at) AS pickup_hour, CAST(pickup_at AS DATE) AS pickup_date,
    CAST(hour(pickup_at) AS INTEGER) AS pickup_hour_of_day, strftime(pickup_at, '%a') AS pickup_day_name
FROM staged
