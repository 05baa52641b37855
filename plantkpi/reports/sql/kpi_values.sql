-- One row per station, day and known measure, also in whole hundredths.
SELECT *, (kpi_value * 100)::BIGINT AS whole
FROM station_day_measures
UNPIVOT (kpi_value FOR kpi_name IN (oee_pct, defect_rate_pct, downtime_minutes, mtbf_hours, mttr_hours))
