WITH lost AS (
    SELECT station_id, condition_class AS loss_type, sum(us) AS us
    FROM classified_time
    WHERE condition_class IN ('BREAKDOWN', 'MICRO_STOP', 'PLANNED_STOP')
    GROUP BY ALL
    UNION ALL
    SELECT station_id, unnest(['SCRAP', 'REWORK']), unnest([scrapped, reworked]) * 36000000 FROM station_quantities
)
SELECT station_id, loss_type, round(us // 3600000, -1) / 1000 AS loss_hours,
       round(us * 100000 // nullif(sum(us) OVER (PARTITION BY station_id), 0), -1) / 1000 AS loss_pct
FROM lost
