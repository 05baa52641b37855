SELECT * FROM (
    SELECT 'bookings', 'id', 'unique', count(*) - count(DISTINCT id) FROM bookings
    UNION ALL SELECT 'machine_condition_data', 'id', 'unique', count(*) - count(DISTINCT id) FROM machine_condition_data
    UNION ALL SELECT 'work_orders', 'id', 'unique', count(*) - count(DISTINCT id) FROM work_orders
    UNION ALL SELECT 'active_workorders', 'id', 'unique', count(*) - count(DISTINCT id) FROM active_workorders
    UNION ALL SELECT 'bookings', 'workorder_id', 'not_null', count(*) - count(workorder_id) FROM bookings
    UNION ALL SELECT 'bookings', 'station_id', 'not_null', count(*) - count(station_id) FROM bookings
    UNION ALL SELECT 'bookings', 'date_of_booking', 'not_null', count(*) - count(date_of_booking) FROM bookings
    UNION ALL SELECT 'bookings', 'state', 'not_null', count(*) - count(state) FROM bookings
    UNION ALL SELECT 'machine_condition_data', 'station_id', 'not_null', count(*) - count(station_id)
        FROM parsed_states
    UNION ALL SELECT 'machine_condition_data', 'condition_id', 'not_null', count(*) - count(condition_id)
        FROM parsed_states
    UNION ALL SELECT 'machine_condition_data', 'date_from', 'not_null', count(*) - count(from_us)
        FROM parsed_states
    UNION ALL SELECT 'machine_condition_data', 'date_to', 'not_null', count(*) - count(to_us)
        FROM parsed_states
    UNION ALL SELECT 'active_workorders', 'workorder_id', 'not_null', count(*) - count(workorder_id)
        FROM active_workorders
    UNION ALL SELECT 'active_workorders', 'station_id', 'not_null', count(*) - count(station_id)
        FROM active_workorders
    UNION ALL SELECT 'bookings', 'workorder_id', 'foreign_key', count(workorder_id)
        FROM bookings ANTI JOIN work_orders AS parent ON parent.id = workorder_id
    UNION ALL SELECT 'bookings', 'station_id', 'foreign_key', count(station_id)
        FROM bookings ANTI JOIN stations AS parent ON parent.id = station_id
    UNION ALL SELECT 'bookings', 'failed_id', 'foreign_key', count(failed_id)
        FROM bookings ANTI JOIN failure_types AS parent ON parent.failure_type_id = failed_id
    UNION ALL SELECT 'machine_condition_data', 'station_id', 'foreign_key', count(station_id)
        FROM machine_condition_data ANTI JOIN stations AS parent ON parent.id = station_id
    UNION ALL SELECT 'machine_condition_data', 'condition_id', 'foreign_key', count(condition_id)
        FROM machine_condition_data ANTI JOIN machine_conditions AS parent ON parent.id = condition_id
    UNION ALL SELECT 'active_workorders', 'workorder_id', 'foreign_key', count(workorder_id)
        FROM active_workorders ANTI JOIN work_orders AS parent ON parent.id = workorder_id
    UNION ALL SELECT 'active_workorders', 'station_id', 'foreign_key', count(station_id)
        FROM active_workorders ANTI JOIN stations AS parent ON parent.id = station_id
    UNION ALL SELECT 'failure_types', 'failure_group_id', 'foreign_key', count(failure_group_id)
        FROM failure_types ANTI JOIN failure_groups AS parent ON parent.id = failure_group_id
) AS checks(table_name, column_name, kind, violations)
