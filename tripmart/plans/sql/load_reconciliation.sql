, r AS (
    SELECT loaded_at, count(*) AS raw_rows, CAST(count_if(coalesce(is_valid, false)) AS BIGINT) AS staged_rows,
        CAST(count_if(NOT coalesce(is_valid, false)) AS BIGINT) AS rejected_rows, count(DISTINCT trip_id) AS distinct_trips
    FROM keyed GROUP BY loaded_at
),
fr AS (SELECT loaded_at, count(*) AS fact_rows FROM fact GROUP BY loaded_at)
SELECT r.loaded_at, r.raw_rows, r.staged_rows, r.rejected_rows, r.distinct_trips, coalesce(fr.fact_rows, 0) AS fact_rows
FROM r LEFT JOIN fr ON r.loaded_at = fr.loaded_at
