SELECT * EXCLUDE (whole), sum(whole) OVER recent / (100 * count(*) OVER recent) AS ma_value,
       100 * (whole * count(*) OVER recent - sum(whole) OVER recent) / nullif(sum(whole) OVER recent, 0) + 0
           AS deviation_pct,
       CASE WHEN abs(deviation_pct) > 40 THEN 'critical' WHEN abs(deviation_pct) > 20 THEN 'warning'
            ELSE 'normal' END AS severity
FROM kpi_values
WINDOW recent AS (PARTITION BY station_id, kpi_name ORDER BY production_day ROWS 7 PRECEDING)
