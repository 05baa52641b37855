WITH listed(table_name, name, group_type, description, usage_count) AS (
    SELECT 'part_groups', part_group, min(part_group_type), NULL, count(*) FROM part_master GROUP BY 2
    UNION ALL SELECT 'part_types', part_type, NULL, NULL, count(*) FROM part_master GROUP BY 2
    UNION ALL SELECT 'part_group_types', part_group_type, NULL, NULL, count(*) FROM part_master GROUP BY 2
    UNION ALL SELECT 'erp_groups', erp_grp_no, NULL, min(erp_grp_desc), count(*)
              FROM (SELECT unnest(worksteps, recursive := true) FROM workplans) GROUP BY 2
)
SELECT table_name, name, row_number() OVER (ORDER BY table_name, name) AS id, group_type, description, usage_count
FROM listed
WHERE name IS NOT NULL
