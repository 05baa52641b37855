SELECT id, workorder_id, station_id, state
FROM active_workorders
SEMI JOIN work_orders ON work_orders.id = workorder_id
SEMI JOIN stations ON stations.id = station_id
QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at) = 1
