, m AS (
    SELECT trip_id, source_file, pickup_at,
        nullif(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), 'yellow_tripdata_(\d{4}-\d{2})', 1), '') AS file_month,
        strftime(pickup_date, '%Y-%m') AS pickup_month
    FROM fact
)
SELECT trip_id, source_file, pickup_at, file_month, pickup_month,
    CAST((CAST(left(file_month, 4) AS INTEGER) * 12 + CAST(right(file_month, 2) AS INTEGER))
       - (CAST(left(pickup_month, 4) AS INTEGER) * 12 + CAST(right(pickup_month, 2) AS INTEGER)) AS INTEGER) AS months_late
FROM m WHERE file_month IS NOT NULL AND pickup_month IS NOT NULL AND file_month <> pickup_month
