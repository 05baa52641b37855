WITH standards(code, description) AS (
    VALUES ('FT-SB', 'Solder Bridge'), ('FT-IS', 'Insufficient Solder'), ('FT-MC', 'Missing Component'),
           ('FT-WC', 'Wrong Component'), ('FT-SC', 'Short Circuit'), ('FT-OC', 'Open Circuit')
), flagged AS (
    SELECT *, starts_with(failure_type_code, 'GEN-FT-') AS was_generated FROM failure_types
)
SELECT failure_type_id, coalesce(code, failure_type_code) AS failure_type_code,
       coalesce(description, failure_type_desc) AS failure_type_desc, failure_group_id,
       if(was_generated, TIMESTAMP '2025-02-10', make_timestamp(epoch_us(updated_at))) AS updated_at,
       was_generated AND code IS NULL AS needs_review
FROM flagged
LEFT JOIN standards ON starts_with(failure_type_code, 'GEN-' || code || '-')
