WITH down AS (
    SELECT production_day, station_id, sum(downtime_minutes::DECIMAL(18, 2))::DOUBLE AS summed
    FROM downtime_by_label
    GROUP BY ALL
)
SELECT production_day, station_id::VARCHAR AS station_id, dashboard_overview.station_name, oee_pct,
       defect_rate_pct, coalesce(summed, 0) AS downtime_minutes, mtbf_hours, mttr_hours
FROM dashboard_overview
LEFT JOIN quality_kpi_daily USING (production_day, station_id)
LEFT JOIN down USING (production_day, station_id)
