, parts AS (
    -- Each trip cut into the hours that it touches.
    SELECT h.hour, pickup_at, greatest(pickup_at, h.hour) AS begins, least(dropoff_at, h.hour + INTERVAL 1 HOUR) AS ends
    FROM latest, unnest(generate_series(date_trunc('hour', pickup_at), dropoff_at - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS h(hour)
), changes AS (
    SELECT hour, begins AS happened, 1 AS change FROM parts
    UNION ALL
    SELECT hour, ends, -1 FROM parts
), counts AS (
    SELECT hour, sum(change) OVER (PARTITION BY hour ORDER BY happened RANGE UNBOUNDED PRECEDING) AS occupied FROM changes
), peaks AS (
    SELECT hour, CAST(max(occupied) AS BIGINT) AS peak FROM counts GROUP BY hour
)
SELECT hour, count(*) FILTER (pickup_at >= hour) AS trips_started, any_value(peak) AS peak_occupied,
    sum(epoch_us(ends) - epoch_us(begins)) / 3600000000 AS mean_occupied
FROM parts JOIN peaks USING (hour)
GROUP BY hour
