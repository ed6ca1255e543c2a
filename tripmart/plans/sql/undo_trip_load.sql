, others AS (
    SELECT * FROM staged WHERE loaded_at <> TIMESTAMP '2024-04-15 02:15:00'
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC) = 1
)
SELECT l.trip_id, CASE WHEN o.trip_id IS NULL THEN 'removed' ELSE 'restored' END AS action,
    l.total_amount AS undone_total_amount, o.loaded_at AS restored_loaded_at, o.total_amount AS restored_total_amount
FROM latest l LEFT JOIN others o USING (trip_id)
WHERE l.loaded_at = TIMESTAMP '2024-04-15 02:15:00'
