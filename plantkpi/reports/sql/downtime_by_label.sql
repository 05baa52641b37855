SELECT production_day, station_id, station_name, label AS downtime_type,
       round(us // 3600000, -1) / 1000 AS downtime_hours, round(us // 60000, -1) / 1000 AS downtime_minutes,
       events AS downtime_events
FROM label_days
WHERE label NOT IN ('Running', 'Micro Stop', 'Waiting', 'Cooling phase during molding', 'Rate Deviation & Others')
