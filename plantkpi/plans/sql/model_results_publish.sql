SELECT 'zscore_results' AS table_name, count(*) AS row_count, fsum(kpi_value) AS control_total
FROM kpi_zscores
UNION ALL SELECT 'iqr_results', count(*), fsum(upper_bound) FROM kpi_iqr
UNION ALL SELECT 'ma_results', count(*), fsum(ma_value) FROM kpi_moving_average
UNION ALL SELECT 'forecast_results', count(*), fsum(predicted) FROM oee_forecast_backtest
UNION ALL SELECT 'iforest_results', count(*), fsum(oee_pct) FROM station_day_measures
