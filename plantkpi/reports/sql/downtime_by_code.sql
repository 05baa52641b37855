WITH causes(condition_id, cause) AS (
    VALUES (5, 'MICRO_STOP'), (6, 'CLEANING'), (7, 'RATE_DEVIATION'), (8, 'SETUP'), (9, 'PART_SHORTAGE'),
           (10, 'BREAKDOWN'), (11, 'PLANNED_MAINTENANCE'), (16, 'NO_PRODUCTION_BREAK')
)
SELECT station_id, event_time::DATE AS production_day, coalesce(cause, 'OTHER_STOP') AS downtime_type,
       round(sum(duration_seconds) * 1000 // 3600, -1) / 1000 AS downtime_hours,
       round(sum(duration_seconds) * 1000 // 60, -1) / 1000 AS downtime_minutes, count(*) AS downtime_events
FROM load_state_intervals
LEFT JOIN causes USING (condition_id)
WHERE condition_id != 17
GROUP BY ALL
