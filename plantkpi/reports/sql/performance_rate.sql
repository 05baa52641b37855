SELECT station_id, round(run // 3600000, -1) / 1000 AS run_hours,
       round(micro // 3600000, -1) / 1000 AS micro_stop_hours,
       round(run * 100000 // nullif(run + micro, 0), -1) / 1000 AS performance_rate_pct
FROM (
    SELECT station_id, sum(us) FILTER (condition_id = 17) AS run, sum(us) FILTER (condition_id IN (10, 12)) AS micro
    FROM classified_time
    GROUP BY ALL
)
