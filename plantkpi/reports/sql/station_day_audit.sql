SELECT station_id, event_time::DATE AS production_day, count(*) AS nb_rows,
       sum(duration_seconds)::BIGINT AS total_seconds,
       round(sum(duration_seconds) * 1000 // 3600, -1) / 1000 AS total_hours,
       max(duration_seconds) AS max_duration_s
FROM load_state_intervals
GROUP BY ALL
