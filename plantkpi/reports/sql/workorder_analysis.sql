SELECT workorder_id, workorder_no, workorder_qty AS planned_qty, total_qty::BIGINT AS actual_production,
       scrap_qty::BIGINT AS total_scrap, rework_qty::BIGINT AS total_rework,
       actual_production - total_scrap - total_rework AS good_qty,
       round(good_qty * 100000 // nullif(actual_production, 0), -1) / 1000 AS quality_rate_pct,
       round(actual_production * 100000000 // nullif(planned_qty * 1000, 0)::BIGINT, -1) / 1000
           AS production_adherence_pct
FROM quality_data
JOIN load_work_orders ON id = workorder_id
SEMI JOIN counted_assignments USING (workorder_id)
QUALIFY row_number() OVER (PARTITION BY workorder_id ORDER BY event_time DESC NULLS FIRST, quality_id) = 1
