SELECT oee_daily.* EXCLUDE (quality_missing), mtbf_hours, mttr_hours
FROM oee_daily
LEFT JOIN station_mtbf_mttr USING (station_id)
