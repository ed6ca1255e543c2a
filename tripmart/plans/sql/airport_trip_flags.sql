SELECT s.trip_id, s.loaded_at, s.pickup_location_id, s.dropoff_location_id,
    coalesce(pz.is_airport, false) OR coalesce(dz.is_airport, false) AS is_airport_trip
FROM staged s
LEFT JOIN dim pz ON s.pickup_location_id = pz.location_id
LEFT JOIN dim dz ON s.dropoff_location_id = dz.location_id
