WITH days AS (
    SELECT event_time::DATE AS production_day, station_id, sum(duration_seconds) AS all_s,
           sum(duration_seconds * (condition_id NOT IN (8, 12, 16))::INT) AS up_s
    FROM load_state_intervals
    GROUP BY ALL
)
SELECT production_day, station_id,
       round(up_s * 1000 // 3600, -1) / 1000 AS operating_time,
       round(all_s * 1000 // 3600, -1) / 1000 AS planned_time,
       round(up_s * 100000 // all_s, -1) / 100000 AS availability_rate
FROM days
WHERE all_s > 0
