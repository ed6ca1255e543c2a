, counts AS (
    SELECT count(*) AS n,
        count_if(fare_amount < 0 OR extra_amount < 0 OR mta_tax < 0 OR tip_amount < 0 OR tolls_amount < 0
                 OR improvement_surcharge < 0 OR congestion_surcharge < 0 OR airport_fee < 0) AS negative_charge,
        count_if(trip_distance = 0) AS zero_distance,
        count_if(trip_duration_minutes = 0) AS zero_duration,
        count_if(trip_duration_minutes > 300) AS long_duration,
        count_if(trip_duration_minutes > 0 AND trip_distance / (trip_duration_minutes / 60.0) > 80) AS high_speed
    FROM fact
)
SELECT rule, CAST(failures AS BIGINT) AS failures, failures / nullif(n, 0) AS share
FROM counts UNPIVOT (failures FOR rule IN (negative_charge, zero_distance, zero_duration, long_duration, high_speed))
