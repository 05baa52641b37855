WITH rated AS (
    SELECT station_id, event_time::DATE AS production_day, sum(total_qty)::BIGINT AS total_production,
           sum(scrap_qty)::BIGINT AS total_scrap,
           round(sum(scrap_qty) * 100000 // nullif(sum(total_qty), 0), -1) AS rate
    FROM quality_data
    WHERE station_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
), framed AS (
    SELECT *, sum(rate) OVER recent AS summed, nullif(count(rate) OVER recent, 0) AS n
    FROM rated
    WINDOW recent AS (PARTITION BY station_id ORDER BY production_day ROWS 2 PRECEDING)
)
SELECT station_id, production_day, total_production, total_scrap, rate / 1000 AS scrap_rate_pct,
       round(summed // n, -1) / 1000 AS predicted_scrap_rate_j1,
       round((n * rate - summed) // n, -1) / 1000 AS deviation,
       if(5 * n * rate > 6 * summed, 'SCRAP_ALERT', 'NORMAL') AS alert_flag
FROM framed
