SELECT assigned.id AS assignment_id, workorder_id, workorder_no, station_id, workorder_qty, startdate,
       deliverydate, status, if(deliverydate >= TIMESTAMP '2025-02-10', 'ON_TIME', 'DELAYED') AS planning_status,
       greatest(DATE '2025-02-10' - deliverydate::DATE, 0)::INT AS delay_days
FROM counted_assignments AS assigned
JOIN load_work_orders ON load_work_orders.id = workorder_id
