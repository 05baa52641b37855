SELECT production_day, total_production, quantile_cont(total_production, 0.25) OVER () AS q1,
       quantile_cont(total_production, 0.75) OVER () AS q3, q3 - q1 AS iqr,
       if(abs(total_production - (q1 + q3) / 2) > 2 * iqr, 'ANOMALY', 'NORMAL') AS anomaly_flag
FROM daily_output
