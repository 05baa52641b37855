WITH newest AS (
    SELECT id AS workplan_id
    FROM workplans
    WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY part_no ORDER BY workplan_version DESC NULLS LAST, id DESC) = 1
), timed AS (
    SELECT *, CASE time_unit WHEN 's' THEN 1 WHEN 'min' THEN 60 WHEN 'h' THEN 3600 END AS unit_s
    FROM routing_overview
    SEMI JOIN newest USING (workplan_id)
    WHERE erp_grp_no IS NOT NULL
)
SELECT erp_grp_no, date_trunc('week', startdate)::DATE AS start_week, count(*) AS steps,
       count(*) - count(unit_s) AS untimed_steps,
       round(sum((setup_time * 100)::HUGEINT * unit_s) // 360, -1) / 1000 AS setup_hours,
       round(sum((te_machine * 100)::HUGEINT * (workorder_qty * 1000)::HUGEINT * unit_s) // 360000, -1) / 1000
           AS machine_hours,
       round(sum((te_person * 100)::HUGEINT * (workorder_qty * 1000)::HUGEINT * unit_s) // 360000, -1) / 1000
           AS labour_hours
FROM timed
GROUP BY ALL
