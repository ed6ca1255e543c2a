, loads AS (
    SELECT DISTINCT loaded_at FROM typed
), reads AS (
    SELECT loaded_at, 'new' AS reader, loaded_at AS seen FROM loads
    UNION ALL
    SELECT loaded_at, 'old', lag(loaded_at) OVER (ORDER BY loaded_at) FROM loads
), versions AS (
    SELECT r.loaded_at, r.reader, s.trip_id, s.total_amount FROM reads r JOIN staged s ON s.loaded_at <= r.seen
    QUALIFY row_number() OVER (PARTITION BY r.loaded_at, r.reader, s.trip_id ORDER BY s.loaded_at DESC) = 1
)
SELECT loaded_at, reader, count(*) AS fact_trips, sum(total_amount) AS gross_revenue, count(*) AS daily_trips, count(*) AS hourly_trips
FROM versions WHERE loaded_at > (SELECT min(loaded_at) FROM loads)
GROUP BY ALL
