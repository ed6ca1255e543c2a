, fields AS (
    UNPIVOT (
        SELECT DISTINCT trip_id, loaded_at, COLUMNS(* EXCLUDE (trip_id, loaded_at, store_and_fwd_flag, source_file, source_row_number))::VARCHAR
        FROM staged
    ) ON COLUMNS(* EXCLUDE (trip_id, loaded_at)) INTO NAME field VALUE content
), versions AS (
    SELECT DISTINCT trip_id, loaded_at, lag(loaded_at) OVER (PARTITION BY trip_id ORDER BY loaded_at) AS earlier
    FROM (SELECT DISTINCT trip_id, loaded_at FROM staged)
), compared AS (
    SELECT v.trip_id, v.loaded_at, field, count(DISTINCT content) > 1 OR count(*) = 1 AS differs
    FROM versions v JOIN fields f ON f.trip_id = v.trip_id AND f.loaded_at IN (v.loaded_at, v.earlier)
    WHERE v.earlier IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT v.trip_id, v.loaded_at, v.earlier, coalesce(list(c.field ORDER BY c.field) FILTER (c.differs), []) AS changed_fields
    FROM versions v LEFT JOIN compared c USING (trip_id, loaded_at)
    GROUP BY ALL
)
SELECT DISTINCT s.loaded_at, s.trip_id, CASE WHEN c.earlier IS NULL THEN 'insert' ELSE 'update' END AS change, c.changed_fields,
    s.* EXCLUDE (loaded_at, trip_id, store_and_fwd_flag, source_file, source_row_number), s.source_file, s.source_row_number
FROM changes c JOIN staged s USING (trip_id, loaded_at)
WHERE c.earlier IS NULL OR len(c.changed_fields) > 0
