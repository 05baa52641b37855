SELECT 'mtbf_kpi' AS table_name, count(*) AS row_count, fsum(run_time_hours) AS control_total FROM station_mtbf_mttr
UNION ALL SELECT 'mttr_kpi', count(*), fsum(breakdown_time_hours) FROM station_mtbf_mttr WHERE failure_count > 0
UNION ALL SELECT 'dashboard_overview', count(*), fsum(mttr_hours) FROM dashboard_overview
UNION ALL SELECT 'reliability_diagnostic_kpi', count(*), fsum(mtbf_hours) FROM reliability_diagnostic
