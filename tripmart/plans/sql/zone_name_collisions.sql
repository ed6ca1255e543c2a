SELECT borough, zone, list_sort(list_distinct(list(location_id))) AS location_ids, CAST(count(DISTINCT location_id) AS INTEGER) AS n
FROM dim GROUP BY borough, zone HAVING count(DISTINCT location_id) >= 2
