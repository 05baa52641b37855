SELECT 'quality_kpi' AS table_name, count(*) AS row_count, fsum(quality_pct) AS control_total
FROM quality_kpi_daily
UNION ALL SELECT 'defect_rate_kpi', count(*), fsum(defect_rate_pct) FROM quality_kpi_daily
UNION ALL SELECT 'scrap_by_day_kpi', count(*), fsum(scrap_rate_pct) FROM quality_kpi_daily
UNION ALL SELECT 'oee_kpi', count(*), fsum(oee_pct) FROM oee_daily
UNION ALL SELECT 'downtime_by_station_kpi', count(*), fsum(downtime_minutes) FROM downtime_by_label
UNION ALL SELECT 'pareto_losses_kpi', count(*), fsum(cumulative_pct) FROM pareto_daily_states
UNION ALL SELECT 'dashboard_overview', count(*), fsum(mtbf_hours) FROM dashboard_overview
UNION ALL SELECT 'failure_loss_diagnostic_kpi', count(*), fsum(action_rule) FROM station_action_plan
