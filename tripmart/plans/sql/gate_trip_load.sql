, deliveries AS (
    SELECT source_file, loaded_at, count(*) AS raw_rows, count(*) FILTER (is_valid IS NOT TRUE) AS rejected_rows
    FROM keyed GROUP BY ALL
), judged AS (
    SELECT *, rejected_rows / raw_rows AS rejected_share, rejected_rows / raw_rows <= 0.1 AS accepted FROM deliveries
), kept AS (
    SELECT s.trip_id, s.source_file, s.loaded_at
    FROM staged s JOIN judged j ON s.source_file IS NOT DISTINCT FROM j.source_file AND s.loaded_at IS NOT DISTINCT FROM j.loaded_at
    WHERE j.accepted
    QUALIFY row_number() OVER (PARTITION BY s.trip_id ORDER BY s.loaded_at DESC NULLS LAST, s.source_file DESC NULLS LAST) = 1
), loaded AS (
    SELECT source_file, loaded_at, count(*) AS trips FROM kept GROUP BY ALL
)
SELECT j.source_file, j.loaded_at, j.raw_rows, j.rejected_rows, j.rejected_share, j.accepted, coalesce(l.trips, 0) AS fact_trips
FROM judged j LEFT JOIN loaded l ON l.source_file IS NOT DISTINCT FROM j.source_file AND l.loaded_at IS NOT DISTINCT FROM j.loaded_at
