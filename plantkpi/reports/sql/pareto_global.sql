-- Losses are added up in picoseconds. What the divisions cut off is made good by rounding the sums to nanoseconds.
WITH remade AS (
    SELECT round(sum(scrapped * 360000000000000000 // centi_rate), -3) AS scrap_ps,
           round(sum(reworked * 360000000000000000 // centi_rate), -3) AS rework_ps
    FROM station_quantities
    JOIN (SELECT id, nullif(nominal_rate_pph * 100, 0)::BIGINT AS centi_rate FROM stations) ON id = station_id
), lost AS (
    SELECT condition_class AS loss_type, sum(us) * 1000000 AS ps
    FROM classified_time
    WHERE condition_class IN ('BREAKDOWN', 'MICRO_STOP', 'PLANNED_STOP')
    GROUP BY ALL
    UNION ALL
    SELECT unnest(['SCRAP', 'REWORK']), unnest([scrap_ps, rework_ps]) FROM remade
)
SELECT loss_type, round(ps // 3600000000000, -1) / 1000 AS loss_hours,
       round(ps * 100000 // nullif(sum(ps) OVER (), 0), -1) / 1000 AS loss_pct,
       round((0 * ps + sum(ps) OVER (ORDER BY ps DESC, loss_type)) * 100000 // nullif(sum(ps) OVER (), 0), -1)
           / 1000 AS cumulative_pct
FROM lost
