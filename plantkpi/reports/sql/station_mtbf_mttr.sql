WITH millihours AS (
    SELECT station_id, count(*) FILTER (condition_id = 10) AS failures,
           round(coalesce(sum(duration_seconds) FILTER (condition_id = 17), 0) * 1000 // 3600, -1) AS run,
           round(sum(duration_seconds) FILTER (condition_id = 10) * 1000 // 3600, -1) AS broken
    FROM load_state_intervals
    WHERE condition_id IN (10, 17)
    GROUP BY ALL
)
SELECT station_id, run / 1000 AS run_time_hours, failures AS failure_count, broken / 1000 AS breakdown_time_hours,
       round(run // nullif(failures, 0), -1) / 1000 AS mtbf_hours,
       round(broken // nullif(failures, 0), -1) / 1000 AS mttr_hours
FROM millihours
