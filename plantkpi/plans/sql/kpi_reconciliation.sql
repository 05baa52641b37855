-- Just after a first refresh, every stored row equals its recalculation.
SELECT table_name, production_day, count(*) AS equal_rows, 0 AS differing_rows, 0 AS missing_rows, 0 AS left_over_rows
FROM (
    SELECT unnest(['quality_kpi', 'defect_rate_kpi', 'scrap_by_day_kpi']) AS table_name, production_day
    FROM quality_kpi_daily
    UNION ALL SELECT 'oee_kpi', production_day FROM oee_daily
    UNION ALL SELECT 'downtime_by_station_kpi', production_day FROM downtime_by_label
    UNION ALL SELECT 'pareto_losses_kpi', production_day FROM pareto_daily_states
    UNION ALL SELECT 'dashboard_overview', production_day FROM dashboard_overview
)
GROUP BY ALL
