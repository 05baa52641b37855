WITH standards(name, wording) AS (
    VALUES ('Solder Defects', 'solder defects'), ('Component Defects', 'component defects'),
           ('PCB Defects', 'PCB defects'), ('Process Defects', 'process defects'),
           ('Electrical Failures', 'electrical failures'), ('Cosmetic Defects', 'cosmetic defects')
), cleaned AS (
    SELECT id, failure_group_name AS old_name, failure_group_desc AS old_text, updated_at,
           coalesce(by_name.name, failure_group_name) AS new_name,
           coalesce(upper(by_text.wording[1]) || by_text.wording[2:], failure_group_desc) AS new_text
    FROM failure_groups
    LEFT JOIN standards AS by_name ON starts_with(failure_group_name, 'GEN-' || by_name.name || '-')
    LEFT JOIN standards AS by_text ON starts_with(failure_group_desc, 'Generated ' || by_text.wording)
)
SELECT id, new_name AS failure_group_name, new_text AS failure_group_desc,
       if(starts_with(old_name, 'GEN-') OR starts_with(old_text, 'Generated'),
          TIMESTAMP '2025-02-10', make_timestamp(epoch_us(updated_at))) AS updated_at,
       starts_with(new_name, 'GEN-') OR starts_with(new_text, 'Generated') AS needs_review
FROM cleaned
