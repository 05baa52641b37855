WITH descriptions(condition_name, standard) AS (
    VALUES ('106', 'Idle'), ('1000', 'Running'), ('1001', 'Waiting'), ('1002', 'Cooling phase during molding'),
           ('1003', 'Micro Stop'), ('1012', 'Repair'), ('2000', 'Breakdown'), ('2002', 'Calibration'),
           ('3001', 'Material Check'), ('5001', 'Cleaning'), ('6001', 'Setup'), ('7001', 'Meeting')
), standard_groups(id, name, description, codes) AS (
    VALUES (4, 'Unplanned Downtime', 'The station should be working but cannot', ['1012', '2000', '2100']),
           (5, 'Planned Downtime', 'The station is stopped on purpose',
            ['2002', '3000', '3001', '3002', '3003', '3004', '3005', '3100', '5001', '6001']),
           (6, 'Operational', 'The station is in production, short interruptions included',
            ['1000', '1001', '1002', '1003', '1200'])
)
SELECT landed.id, condition_name, coalesce(standard, condition_description) AS condition_description,
       coalesce(moved.id, group_id) AS group_id, coalesce(named.name, group_name) AS group_name,
       coalesce(named.description, group_description) AS group_description,
       TIMESTAMP '2025-02-10' AS updated_at
FROM machine_conditions AS landed
LEFT JOIN descriptions USING (condition_name)
LEFT JOIN standard_groups AS moved ON list_contains(moved.codes, condition_name)
LEFT JOIN standard_groups AS named ON named.id = coalesce(moved.id, group_id)
