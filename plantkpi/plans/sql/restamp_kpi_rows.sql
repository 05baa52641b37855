WITH stored AS (
    SELECT 'defect_rate_kpi' AS table_name, station_id, production_day FROM quality_kpi_daily
    UNION ALL
    SELECT 'reliability_diagnostic_kpi', station_id, NULL FROM station_mtbf_mttr
)
SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY station_id, production_day) AS row_no,
       TIMESTAMP '2025-02-10' - to_minutes(10 * row_no) AS stamped_at
FROM stored
