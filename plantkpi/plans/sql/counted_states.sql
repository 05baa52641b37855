-- The earliest complete version of each state.
SELECT *, to_us - from_us AS us
FROM parsed_states
WHERE station_id IS NOT NULL AND condition_id IS NOT NULL AND to_us - from_us IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at) = 1
