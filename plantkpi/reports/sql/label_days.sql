-- State time per station, start day and non-null label.
SELECT production_day, station_id, coalesce(name, 'Station ' || station_id) AS station_name,
       condition_type AS label, sum(us) AS us, count(*) AS events
FROM counted_states
LEFT JOIN stations ON stations.id = station_id
WHERE condition_type IS NOT NULL
GROUP BY ALL
