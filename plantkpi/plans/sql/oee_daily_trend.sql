WITH spent AS (
    SELECT production_day, station_id, sum(us) AS total,
           sum(us * (condition_id = 17)::INT) AS run,
           sum(us * (condition_id = 5)::INT) AS micro,
           sum(us * (condition_id IN (8, 11, 16))::INT) AS planned,
           sum(us * (condition_id = 10)::INT) AS broken
    FROM day_slices
    GROUP BY ALL
), days AS (
    SELECT spent.*, count(id) AS n, count(id) FILTER (trimmed = 'pass') AS good
    FROM spent
    LEFT JOIN counted_bookings USING (production_day, station_id)
    GROUP BY ALL
)
SELECT production_day, station_id,
       round(total // 3600000, -1) / 1000 AS total_time_hours,
       round(run // 3600000, -1) / 1000 AS run_time_hours,
       round(micro // 3600000, -1) / 1000 AS micro_stop_hours,
       round(planned // 3600000, -1) / 1000 AS planned_stop_hours,
       round(broken // 3600000, -1) / 1000 AS breakdown_hours,
       n AS total_bookings, good AS good_count,
       coalesce(round(run * 100000 // nullif(total - planned, 0), -1) / 1000, 0) AS availability_pct,
       coalesce(round(run * 100000 // nullif(run + micro, 0), -1) / 1000, 0) AS performance_pct,
       coalesce(round(good * 100000 // nullif(n, 0), -1) / 1000, 0) AS quality_pct,
       coalesce(round(run * run * good * 100000 // nullif((total - planned) * (run + micro) * n, 0), -1)
                / 1000, 0) AS oee_pct
FROM days
