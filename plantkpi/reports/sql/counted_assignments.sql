-- The earliest version of each assignment.
SELECT * FROM active_workorders QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at) = 1
