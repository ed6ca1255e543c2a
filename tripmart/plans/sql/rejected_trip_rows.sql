SELECT trip_id, source_file, source_row_number, loaded_at,
    CASE
        WHEN pickup_at IS NULL THEN 'missing_pickup'
        WHEN dropoff_at IS NULL THEN 'missing_dropoff'
        WHEN pickup_at >= dropoff_at THEN 'pickup_not_before_dropoff'
        WHEN trip_distance IS NULL OR trip_distance < 0 OR trip_distance > 100 THEN 'distance_out_of_range'
        ELSE 'total_out_of_range'
    END AS reason
FROM keyed WHERE NOT coalesce(is_valid, false)
