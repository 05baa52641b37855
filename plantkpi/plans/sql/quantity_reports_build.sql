SELECT 'availability_reliability' AS table_name, count(*) AS row_count,
       fsum(availability_oee_pct) AS control_total
FROM availability_reliability
UNION ALL SELECT 'state_distribution', count(*), fsum(total_hours) FROM state_distribution
UNION ALL SELECT 'performance_rate', count(*), fsum(performance_rate_pct) FROM performance_rate
UNION ALL SELECT 'quality_by_station', count(*), fsum(good_qty) FROM quality_by_station
UNION ALL SELECT 'oee_by_station', count(*), fsum(trs_oee_pct) FROM oee_by_station
UNION ALL SELECT 'pareto_global', count(*), fsum(loss_hours) FROM pareto_global
UNION ALL SELECT 'pareto_by_station', count(*), fsum(loss_hours) FROM pareto_by_station
UNION ALL SELECT 'workorder_status', count(*), fsum(delay_days) FROM workorder_status
UNION ALL SELECT 'schedule_adherence', count(*), fsum(planning_respect_pct) FROM schedule_adherence
UNION ALL SELECT 'quality_by_line', count(*), fsum(good_qty) FROM quality_by_line
UNION ALL SELECT 'workorder_analysis', count(*), fsum(actual_production) FROM workorder_analysis
UNION ALL SELECT 'production_by_period', count(*), fsum(total_production) FROM production_by_period
UNION ALL SELECT 'production_anomaly_zscore', count(*), fsum(std_production) FROM production_anomaly_zscore
UNION ALL SELECT 'production_anomaly_iqr', count(*), fsum(iqr) FROM production_anomaly_iqr
UNION ALL SELECT 'production_anomaly_moving_average', count(*), fsum(moving_avg)
    FROM production_anomaly_moving_average
UNION ALL SELECT 'scrap_prediction', count(*), fsum(predicted_scrap_rate_j1) FROM scrap_prediction
