, per_hour AS (
    SELECT pickup_location_id, pickup_hour_of_day, CAST(sum(trip_count) AS BIGINT) AS trips FROM hourly GROUP BY ALL
)
SELECT pickup_location_id, pickup_hour_of_day AS peak_hour_of_day, trips AS peak_trips,
    CAST(sum(trips) OVER (PARTITION BY pickup_location_id) AS BIGINT) AS total_trips,
    trips / sum(trips) OVER (PARTITION BY pickup_location_id) AS peak_share
FROM per_hour
QUALIFY row_number() OVER (PARTITION BY pickup_location_id ORDER BY trips DESC, pickup_hour_of_day ASC) = 1
