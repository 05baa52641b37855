WITH quartiles AS (
    SELECT station_id, kpi_name, quantile_cont(whole, 0.25) AS low, quantile_cont(whole, 0.75) AS high
    FROM kpi_values
    GROUP BY ALL
)
SELECT kpi_values.* EXCLUDE (whole), (5 * low - 3 * high) / 200 AS lower_bound,
       (5 * high - 3 * low) / 200 AS upper_bound,
       CASE WHEN greatest(low - whole, whole - high) > 3 * (high - low) THEN 'critical'
            WHEN greatest(low - whole, whole - high) > 1.5 * (high - low) THEN 'warning'
            ELSE 'normal' END AS severity
FROM kpi_values
JOIN quartiles USING (station_id, kpi_name)
