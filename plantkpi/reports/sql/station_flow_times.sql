SELECT came_from AS from_station_id, station_id AS to_station_id, count(*) AS move_count,
       count(DISTINCT (workorder_id, serial_number_id)) AS unit_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY came_from) AS share_pct,
       avg(us) / 1e6 AS mean_seconds, median(us) / 1e6 AS median_seconds, max(us) / 1e6 AS max_seconds
FROM unit_steps
WHERE came_from != station_id
GROUP BY came_from, station_id
