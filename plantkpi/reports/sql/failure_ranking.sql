SELECT station_id, failed_id::VARCHAR AS failure_group_id, failure_group_name, failure_group_desc,
       n AS failure_count, round(n * 100000 // sum(n) OVER (PARTITION BY station_id), -1) / 1000 AS failure_pct,
       (row_number() OVER (PARTITION BY station_id ORDER BY n DESC, failed_id::VARCHAR))::INT AS rank_in_station
FROM (SELECT station_id, failed_id, count(*) AS n FROM counted_bookings WHERE failed_id IS NOT NULL GROUP BY ALL)
LEFT JOIN failure_groups ON id = failed_id
