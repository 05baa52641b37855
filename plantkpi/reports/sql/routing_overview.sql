SELECT orders.id AS workorder_id, workorder_no, part_number, workorder_qty, status AS workorder_status,
       workorder_state, startdate, deliverydate, plans.id AS workplan_id, workplan_desc, plans.workplan_type,
       workplan_status, plans.workplan_version, is_current,
       unnest(if(len(worksteps) > 0, worksteps, [NULL]), recursive := true),
       description AS part_description, part_type, part_group, part_group_type
FROM load_work_orders AS orders
JOIN workplans AS plans ON is_current AND part_no = part_number
LEFT JOIN part_master USING (part_number)
