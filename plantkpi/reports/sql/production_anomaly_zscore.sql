WITH scored AS (
    SELECT *, (SELECT mean(total_production) FROM daily_output) AS centre,
           (SELECT stddev_samp(total_production) FROM daily_output) AS spread
    FROM daily_output
)
SELECT production_day, total_production, centre AS avg_production, spread AS std_production,
       round((total_production - centre) / nullif(spread, 0), 2) + 0 AS z_score,
       if(abs(total_production - centre) > 3 * spread, 'ANOMALY', 'NORMAL') AS anomaly_flag
FROM scored
