, z AS (SELECT pickup_hour, pickup_location_id, CAST(sum(trip_count) AS BIGINT) AS trip_count FROM hourly GROUP BY ALL)
SELECT pickup_hour, CAST(row_number() OVER (PARTITION BY pickup_hour ORDER BY trip_count DESC, pickup_location_id ASC NULLS LAST) AS INTEGER) AS zone_rank,
    pickup_location_id, trip_count
FROM z
QUALIFY zone_rank <= 3
