SELECT * EXCLUDE (site_id, updated_at), if(starts_with(failure_type_code, 'GEN-'), 'A_SUPPRIMER', 'A_SAUVER') AS verdict
FROM failure_types
ANTI JOIN failure_groups ON id = failure_group_id
