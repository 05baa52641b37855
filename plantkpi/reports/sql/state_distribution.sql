SELECT station_id, coalesce(condition_class, 'UNCLASSIFIED') AS condition_class,
       round(sum(us) // 3600000, -1) / 1000 AS total_hours
FROM classified_time
WHERE us > 0
GROUP BY ALL
