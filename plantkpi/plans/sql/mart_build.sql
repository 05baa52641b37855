SELECT 'load_plant_dimensions' AS table_name, count(*) AS row_count, NULL::DOUBLE AS control_total
FROM load_plant_dimensions
UNION ALL SELECT 'load_failure_types', count(*), NULL::DOUBLE FROM load_failure_types
UNION ALL SELECT 'load_work_orders', count(*), fsum(workorder_qty) FROM load_work_orders
UNION ALL SELECT 'load_active_workorders', count(*), fsum(state) FROM load_active_workorders
UNION ALL SELECT 'load_state_intervals', count(*), fsum(duration_seconds) FROM load_state_intervals
UNION ALL SELECT 'load_bookings', count(*), fsum(process_layer) FROM load_bookings
UNION ALL SELECT 'cycle_time_by_station', count(*), fsum(avg_real_cycle_time) FROM cycle_time_by_station
UNION ALL SELECT 'station_summary', count(*), fsum(yield_pct) FROM station_summary
UNION ALL SELECT 'defect_rate_by_station', count(*), fsum(defect_rate_pct) FROM defect_rate_by_station
UNION ALL SELECT 'line_quality_daily', count(*), fsum(good_qty) FROM line_quality_daily
UNION ALL SELECT 'availability_daily', count(*), fsum(availability_rate) FROM availability_daily
UNION ALL SELECT 'pareto_daily_mixed', count(*), fsum(cumulative_pct) FROM pareto_daily_mixed
UNION ALL SELECT 'station_mtbf_mttr', count(*), fsum(mtbf_hours) FROM station_mtbf_mttr
UNION ALL SELECT 'downtime_by_code', count(*), fsum(downtime_minutes) FROM downtime_by_code
UNION ALL SELECT 'failure_ranking', count(*), fsum(failure_count) FROM failure_ranking
UNION ALL SELECT 'scrap_by_day', count(*), fsum(scrap_rate_pct) FROM scrap_by_day
UNION ALL SELECT 'yield_by_day', count(*), fsum(yield_pct) FROM yield_by_day
UNION ALL SELECT 'oee_daily_trend', count(*), fsum(oee_pct) FROM oee_daily_trend
