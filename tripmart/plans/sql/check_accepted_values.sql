SELECT payment_type, count(*) AS n FROM staged
WHERE payment_type IS NOT NULL AND payment_type NOT IN (0, 1, 2, 3, 4, 5, 6)
GROUP BY payment_type
