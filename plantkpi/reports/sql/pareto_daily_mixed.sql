WITH events AS (
    SELECT station_id, event_time::DATE AS production_day,
           if(condition_id < 8, 'MICRO_STOP', 'BREAKDOWN') AS loss_type, duration_seconds
    FROM load_state_intervals
    WHERE condition_id IN (5, 6, 8, 12, 16)
    UNION ALL
    SELECT station_id, production_day, if(any_case = 'fail', 'REWORK', 'SCRAP'), 3600
    FROM counted_bookings
    WHERE any_case IN ('fail', 'scrap')
), summed AS (
    SELECT station_id, production_day, loss_type, round(sum(duration_seconds) * 1000 // 3600, -1) AS lost
    FROM events
    GROUP BY ALL
)
SELECT station_id, production_day, loss_type, lost / 1000 AS loss_hours,
       round(lost * 100000 // nullif(sum(lost) OVER whole_day, 0), -1) / 1000 AS loss_pct,
       round(sum(lost) OVER ranking * 100000 // nullif(sum(lost) OVER whole_day, 0), -1) / 1000 AS cumulative_pct,
       (row_number() OVER ranking)::INT AS pareto_rank
FROM summed
WINDOW whole_day AS (PARTITION BY station_id, production_day),
       ranking AS (PARTITION BY station_id, production_day ORDER BY lost DESC, loss_type)
