SELECT trip_id, count(*) AS n FROM staged WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING count(*) > 1
