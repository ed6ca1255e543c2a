, k AS (
    SELECT *, nullif(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), 'yellow_tripdata_(\d{4}-\d{2})', 1), '') AS file_month
    FROM keyed
)
SELECT source_file, loaded_at, count(*) AS rows, CAST(count_if(coalesce(is_valid, false)) AS BIGINT) AS valid_rows,
    min(pickup_at) AS min_pickup, max(pickup_at) AS max_pickup, any_value(file_month) AS file_month,
    CAST(count_if(pickup_at IS NOT NULL AND file_month IS NOT NULL AND strftime(pickup_at, '%Y-%m') <> file_month) AS BIGINT) AS off_month_rows
FROM k GROUP BY source_file, loaded_at
