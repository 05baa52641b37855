WITH framed AS (
    SELECT *, sum(total_production) OVER recent AS summed, nullif(count(total_production) OVER recent, 0) AS n
    FROM daily_output
    WINDOW recent AS (ORDER BY production_day ROWS 7 PRECEDING)
)
SELECT production_day, total_production, summed / n AS moving_avg,
       round((n * total_production - summed) * 1000 // n, -1) / 1000 AS deviation,
       if(abs(n * total_production - summed) > n * 10000, 'ANOMALY', 'NORMAL') AS anomaly_flag
FROM framed
