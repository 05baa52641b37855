SELECT 'bookings' AS check_name, count(*) AS check_value FROM bookings
UNION ALL SELECT 'machine_condition_data', count(*) FROM machine_condition_data
UNION ALL SELECT 'quality_data', count(*) FROM quality_data
UNION ALL SELECT 'work_orders', count(*) FROM work_orders
UNION ALL SELECT 'active_workorders', count(*) FROM active_workorders
UNION ALL SELECT 'stations', count(*) FROM stations
UNION ALL SELECT 'sites', count(*) FROM sites
UNION ALL SELECT 'failure_types', count(*) FROM failure_types
UNION ALL SELECT unnest(['mcd_count', 'mcd_stations']), unnest([count(*), count(DISTINCT station_id)])
    FROM counted_states
UNION ALL SELECT unnest(['bookings_count', 'bookings_stations']), unnest([count(*), count(DISTINCT station_id)])
    FROM counted_bookings
UNION ALL SELECT 'uncovered_stations', count(DISTINCT station_id)
    FROM counted_bookings ANTI JOIN counted_states USING (station_id)
