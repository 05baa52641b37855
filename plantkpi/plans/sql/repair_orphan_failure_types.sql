WITH planned AS (
    SELECT failure_type_id, landed.failure_type_code, landed.failure_group_id AS old_group_id,
           CASE WHEN regexp_full_match(landed.failure_type_code, 'FT-EL0[123]') THEN 26
                WHEN regexp_full_match(landed.failure_type_code, 'FT-CS0[12]') THEN 27
                WHEN (landed.failure_type_code, landed.failure_type_desc)
                     = ('2001', 'Short Shot (Incomplete fill)') THEN 25
                ELSE landed.failure_group_id END AS new_group_id,
           verdict
    FROM failure_types AS landed
    LEFT JOIN orphan_failure_types USING (failure_type_id)
), decided AS (
    SELECT *, CASE WHEN verdict = 'A_SUPPRIMER'
                       THEN if(failure_type_id = ANY (SELECT failed_id FROM bookings), 'blocked', 'deleted')
                   WHEN new_group_id IS DISTINCT FROM old_group_id THEN 'reassigned'
                   ELSE 'kept' END AS outcome
    FROM planned
)
SELECT decided.*, outcome != 'deleted' AND failure_groups.id IS NULL AS still_orphan
FROM decided
LEFT JOIN failure_groups ON failure_groups.id = new_group_id
