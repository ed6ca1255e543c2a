, c AS (
    SELECT trip_id, total_amount,
        coalesce(fare_amount, 0) + coalesce(extra_amount, 0) + coalesce(mta_tax, 0) + coalesce(tip_amount, 0)
        + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0) + coalesce(congestion_surcharge, 0)
        + coalesce(airport_fee, 0) AS component_sum
    FROM fact
)
SELECT trip_id, total_amount, component_sum, total_amount - component_sum AS difference
FROM c WHERE abs(total_amount - component_sum) > 0.005
