WITH periods AS (
    SELECT *, unnest(['day', 'week', 'month']) AS period_kind FROM quality_data
)
SELECT period_kind, date_trunc(period_kind, event_time)::DATE AS period_start,
       sum(total_qty)::BIGINT AS total_production, sum(scrap_qty)::BIGINT AS total_scrap,
       sum(rework_qty)::BIGINT AS total_rework, sum(total_qty::BIGINT - scrap_qty - rework_qty)::BIGINT AS good_qty,
       round(good_qty * 100000 // nullif(total_production, 0), -1) / 1000 AS quality_rate_pct,
       round(total_scrap * 100000 // nullif(total_production, 0), -1) / 1000 AS scrap_rate_pct,
       if(period_kind = 'day', round(total_production * 1000 // 24, -1) / 1000, NULL) AS units_per_hour
FROM periods
GROUP BY period_kind, period_start
