-- The warehouse layers over the landed tables, as DuckDB common table expressions:
-- typed rows, staged trips, the zone dimension, the newest trip versions, the fact
-- and both marts.  Each query file continues this WITH list.
WITH typed AS (
    SELECT
        CAST(VendorID AS BIGINT) AS vendor_id,
        tpep_pickup_datetime AS pickup_at,
        tpep_dropoff_datetime AS dropoff_at,
        CAST(passenger_count AS BIGINT) AS passenger_count,
        CAST(trip_distance AS DOUBLE) AS trip_distance,
        CAST(RatecodeID AS BIGINT) AS rate_code_id,
        CAST(store_and_fwd_flag AS VARCHAR) AS store_and_fwd_flag,
        CAST(PULocationID AS BIGINT) AS pickup_location_id,
        CAST(DOLocationID AS BIGINT) AS dropoff_location_id,
        CAST(payment_type AS BIGINT) AS payment_type,
        CAST(fare_amount AS DOUBLE) AS fare_amount,
        CAST(extra AS DOUBLE) AS extra_amount,
        CAST(mta_tax AS DOUBLE) AS mta_tax,
        CAST(tip_amount AS DOUBLE) AS tip_amount,
        CAST(tolls_amount AS DOUBLE) AS tolls_amount,
        CAST(improvement_surcharge AS DOUBLE) AS improvement_surcharge,
        CAST(total_amount AS DOUBLE) AS total_amount,
        CAST(congestion_surcharge AS DOUBLE) AS congestion_surcharge,
        CAST(Airport_fee AS DOUBLE) AS airport_fee,
        source_file, source_row_number, loaded_at
    FROM trip_records
    UNION ALL
    SELECT
        CAST(VendorID AS BIGINT),
        tpep_pickup_datetime,
        tpep_dropoff_datetime,
        CAST(CAST(passenger_count AS DECIMAL(38, 0)) AS BIGINT),
        CAST(trip_distance AS DOUBLE),
        CAST(CAST(RatecodeID AS DECIMAL(38, 0)) AS BIGINT),
        CAST(store_and_fwd_flag AS VARCHAR),
        CAST(PULocationID AS BIGINT),
        CAST(DOLocationID AS BIGINT),
        CAST(payment_type AS BIGINT),
        CAST(fare_amount AS DOUBLE),
        CAST(extra AS DOUBLE),
        CAST(mta_tax AS DOUBLE),
        CAST(tip_amount AS DOUBLE),
        CAST(tolls_amount AS DOUBLE),
        CAST(improvement_surcharge AS DOUBLE),
        CAST(total_amount AS DOUBLE),
        CAST(congestion_surcharge AS DOUBLE),
        CAST(NULL AS DOUBLE),
        source_file, source_row_number, loaded_at
    FROM trip_records_drift
),
keyed AS (
    SELECT md5(coalesce(source_file, '') || '|' || coalesce(CAST(source_row_number AS VARCHAR), '')) AS trip_id, *,
        (pickup_at IS NOT NULL AND dropoff_at IS NOT NULL AND pickup_at < dropoff_at
         AND trip_distance BETWEEN 0 AND 100 AND total_amount BETWEEN 0 AND 1000) AS is_valid
    FROM typed
),
staged AS (
    SELECT * EXCLUDE (is_valid) FROM keyed WHERE is_valid
),
dim AS (
    SELECT CAST(LocationID AS BIGINT) AS location_id, Borough AS borough, Zone AS zone, service_zone,
        coalesce(Zone IN ('JFK Airport', 'LaGuardia Airport', 'Newark Airport'), false) AS is_airport
    FROM taxi_zones
),
latest AS (
    SELECT * FROM staged
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC, source_file DESC) = 1
),
fact AS (
    SELECT
        t.trip_id, t.vendor_id, t.pickup_at, t.dropoff_at,
        date_trunc('hour', t.pickup_at) AS pickup_hour,
        CAST(t.pickup_at AS DATE) AS pickup_date,
        CAST(hour(t.pickup_at) AS INTEGER) AS pickup_hour_of_day,
        strftime(t.pickup_at, '%a') AS pickup_day_name,
        CAST(date_diff('minute', t.pickup_at, t.dropoff_at) AS BIGINT) AS trip_duration_minutes,
        t.passenger_count, t.trip_distance, t.rate_code_id, t.payment_type,
        t.pickup_location_id, pz.borough AS pickup_borough, pz.zone AS pickup_zone, pz.service_zone AS pickup_service_zone,
        t.dropoff_location_id, dz.borough AS dropoff_borough, dz.zone AS dropoff_zone, dz.service_zone AS dropoff_service_zone,
        t.fare_amount, t.extra_amount, t.mta_tax, t.tip_amount, t.tolls_amount, t.improvement_surcharge,
        t.congestion_surcharge, t.airport_fee, t.total_amount,
        t.tip_amount / nullif(t.fare_amount, 0) AS tip_pct_of_fare,
        t.total_amount / nullif(t.trip_distance, 0) AS revenue_per_mile,
        coalesce(pz.is_airport, false) OR coalesce(dz.is_airport, false) AS is_airport_trip,
        t.source_file, t.source_row_number, t.loaded_at
    FROM latest t
    LEFT JOIN dim pz ON t.pickup_location_id = pz.location_id
    LEFT JOIN dim dz ON t.dropoff_location_id = dz.location_id
),
daily AS (
    SELECT pickup_date, pickup_borough, pickup_zone,
        count(*) AS trip_count,
        CAST(count_if(is_airport_trip) AS BIGINT) AS airport_trip_count,
        sum(total_amount) AS gross_revenue,
        sum(fare_amount) AS fare_revenue,
        sum(tip_amount) AS tip_revenue,
        avg(tip_pct_of_fare) AS avg_tip_pct_of_fare,
        avg(trip_distance) AS avg_trip_distance,
        avg(trip_duration_minutes) AS avg_trip_duration_minutes,
        avg(revenue_per_mile) AS avg_revenue_per_mile
    FROM fact
    GROUP BY ALL
),
hourly AS (
    SELECT pickup_hour, pickup_date, pickup_hour_of_day, pickup_day_name, pickup_location_id, pickup_borough, pickup_zone,
        count(*) AS trip_count,
        sum(total_amount) AS gross_revenue,
        avg(total_amount) AS avg_total_amount,
        avg(trip_distance) AS avg_trip_distance,
        avg(trip_duration_minutes) AS avg_trip_duration_minutes,
        CAST(count_if(is_airport_trip) AS BIGINT) AS airport_trip_count
    FROM fact
    GROUP BY ALL
)
