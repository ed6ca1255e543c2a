, times AS (
    SELECT vendor_id, pickup_at AS happened FROM latest WHERE pickup_at >= TIMESTAMP '2024-01-01' AND pickup_at < TIMESTAMP '2024-04-01'
    UNION
    SELECT vendor_id, unnest([TIMESTAMP '2024-01-01', TIMESTAMP '2024-04-01']) FROM latest
), neighbours AS (
    SELECT vendor_id, happened AS gap_start, lead(happened) OVER (PARTITION BY vendor_id ORDER BY happened) AS gap_end FROM times
)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000 AS gap_hours
FROM neighbours WHERE gap_end > gap_start + INTERVAL 2 HOUR
