WITH RECURSIVE planned AS (
    SELECT part_no AS part, coalesce(list_sum([
               ((greatest(s.setup_time, 0) + greatest(s.te_machine, 0) + greatest(s.transport_time, 0)
                 + greatest(s.wait_time, 0)) * 100)::HUGEINT
               * CASE s.time_unit WHEN 's' THEN 1 WHEN 'min' THEN 60 WHEN 'h' THEN 3600 END
               FOR s IN worksteps]), 0) AS own_cs
    FROM workplans
    WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY part_no ORDER BY workplan_version DESC NULLS LAST, id DESC) = 1
), links AS (
    SELECT DISTINCT part_number AS parent, component_number AS child
    FROM (SELECT part_number, unnest(bom_items, recursive := true) FROM part_master)
    WHERE component_number IS NOT NULL
), chains AS (
    -- Every chain from a product, followed until it comes back to a part it has passed.
    SELECT DISTINCT part_number, [part_number] AS passed, false AS loops, coalesce(own_cs, 8640000) AS total_cs,
           (own_cs IS NULL)::INT AS defaulted
    FROM load_work_orders
    LEFT JOIN planned ON part = part_number
    UNION ALL
    SELECT part_number, list_append(passed, child), list_contains(passed, child),
           total_cs + coalesce(own_cs, 8640000), defaulted + (own_cs IS NULL)::INT
    FROM chains
    JOIN links ON parent = passed[-1] AND NOT loops
    LEFT JOIN planned ON part = child
)
SELECT part_number, if(loops, NULL, total_cs / 360000) AS lead_time_hours,
       if(loops, NULL, array_to_string(passed, '>')) AS critical_path, if(loops, NULL, defaulted) AS defaulted_parts,
       loops AS has_loop
FROM chains
WHERE loops OR passed[-1] NOT IN (SELECT parent FROM links)
QUALIFY row_number() OVER (PARTITION BY part_number ORDER BY loops DESC, total_cs DESC, passed) = 1
