WITH rated AS (
    SELECT *, round(total_scrap * 100000 // nullif(total_production, 0), -1) AS rate FROM daily_output
), framed AS (
    SELECT *, sum(rate) OVER recent AS summed, nullif(count(rate) OVER recent, 0) AS n
    FROM rated
    WINDOW recent AS (ORDER BY production_day ROWS 2 PRECEDING)
)
SELECT production_day, total_production, total_scrap, rate / 1000 AS scrap_rate_pct,
       round(summed // n, -1) / 1000 AS predicted_scrap_rate_j1,
       round((n * rate - summed) // n, -1) / 1000 AS deviation,
       if(5 * n * rate > 6 * summed, 'SCRAP_ALERT', 'NORMAL') AS alert_flag
FROM framed
