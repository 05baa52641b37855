WITH rates AS (
    SELECT *, round(run * 100000 // nullif(planned, 0), -1) AS a,
           round(run * 100000 // nullif(run + micro, 0), -1) AS p,
           round((made - scrapped - reworked) * 100000 // nullif(made, 0), -1) AS q
    FROM positive_class_time
    JOIN station_quantities USING (station_id)
)
SELECT station_id, round(planned // 3600000, -1) / 1000 AS planned_production_hours,
       round(run // 3600000, -1) / 1000 AS run_hours, round(broken // 3600000, -1) / 1000 AS breakdown_hours,
       round(micro // 3600000, -1) / 1000 AS micro_stop_hours, a / 1000 AS availability_oee_pct,
       p / 1000 AS performance_rate_pct, made::BIGINT AS total_production, scrapped::BIGINT AS scrap_qty,
       reworked::BIGINT AS rework_qty, (made - scrapped - reworked)::BIGINT AS good_qty,
       q / 1000 AS quality_rate_pct, round(a * p * q // 10000000000, -1) / 1000 AS trs_oee_pct
FROM rates
