SELECT s.trip_id, s.loaded_at, s.pickup_location_id, pz.borough AS pickup_borough, pz.zone AS pickup_zone,
    pz.service_zone AS pickup_service_zone, s.dropoff_location_id, dz.borough AS dropoff_borough,
    dz.zone AS dropoff_zone, dz.service_zone AS dropoff_service_zone
FROM staged s
LEFT JOIN dim pz ON s.pickup_location_id = pz.location_id
LEFT JOIN dim dz ON s.dropoff_location_id = dz.location_id
