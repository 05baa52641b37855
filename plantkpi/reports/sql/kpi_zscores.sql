SELECT * EXCLUDE (whole), (whole - avg(whole) OVER series) / nullif(stddev_samp(whole) OVER series, 0) AS zscore,
       CASE WHEN abs(zscore) > 3 THEN 'critical' WHEN abs(zscore) > 2 THEN 'warning' ELSE 'normal' END AS severity
FROM kpi_values
WINDOW series AS (PARTITION BY station_id, kpi_name)
