WITH clones AS (
    SELECT failure_type_id, failure_type_code, failure_type_desc,
           if(regexp_full_match(failure_type_desc, '(?s)Generated .* \d+'),
              rtrim(failure_type_desc, '0123456789')[11:-2], failure_type_desc) AS base_name
    FROM failure_types
    WHERE starts_with(failure_type_code, 'GEN-')
), judged AS (
    SELECT *, if(base_name IN (SELECT failure_type_desc FROM failure_types ANTI JOIN clones USING (failure_type_id)),
                 'OK_original_present', 'ORPHELIN_a_verifier') AS controle
    FROM clones
)
SELECT *, count(*) OVER (PARTITION BY controle) AS nb FROM judged
