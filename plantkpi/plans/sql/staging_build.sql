SELECT 'sites' AS table_name, count(*) AS row_count FROM sites
UNION ALL SELECT 'stations', count(*) FROM stations
UNION ALL SELECT 'part_master', count(*) FROM part_master
UNION ALL SELECT 'workplans', count(*) FROM workplans
UNION ALL SELECT 'machine_conditions', count(*) FROM machine_conditions
UNION ALL SELECT 'failure_groups', count(*) FROM failure_groups
UNION ALL SELECT 'failure_types', count(*) FROM failure_types
UNION ALL SELECT 'cells', count(DISTINCT cell_id) FROM stations
UNION ALL SELECT 'machine_groups', count(DISTINCT machine_group_id) FROM stations
UNION ALL SELECT 'production_lines', count(DISTINCT line_id) FROM station_lines
UNION ALL SELECT 'machine_condition_groups', count(DISTINCT group_id) FROM machine_conditions
UNION ALL SELECT 'line_stations', count(*) FROM station_lines
UNION ALL SELECT 'worksteps', count(entry) FROM (SELECT unnest(worksteps) AS entry FROM workplans)
UNION ALL SELECT 'bom_items', count(entry) FROM (SELECT unnest(bom_items) AS entry FROM part_master)
UNION ALL SELECT 'work_orders', count(DISTINCT id) FROM work_orders
UNION ALL SELECT 'bookings', count(*) FROM counted_bookings
UNION ALL SELECT 'machine_condition_data', count(*) FROM counted_states
