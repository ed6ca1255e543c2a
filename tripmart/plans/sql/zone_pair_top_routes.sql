SELECT pickup_location_id, route_rank, dropoff_location_id, trips, gross_revenue,
    gross_revenue / nullif(zone_revenue, 0) AS revenue_share
FROM (
    SELECT *, sum(gross_revenue) OVER (PARTITION BY pickup_location_id) AS zone_revenue,
        CAST(row_number() OVER (PARTITION BY pickup_location_id ORDER BY trips DESC, dropoff_location_id NULLS LAST) AS int) AS route_rank
    FROM (
        SELECT pickup_location_id, dropoff_location_id, count(*) AS trips, sum(total_amount) AS gross_revenue
        FROM fact GROUP BY ALL
    )
)
WHERE route_rank <= 3
