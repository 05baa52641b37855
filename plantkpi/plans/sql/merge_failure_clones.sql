WITH planned AS (
    SELECT failure_type_id, own.failure_type_code, base_name,
           (SELECT min(original.failure_type_id) FROM failure_types AS original
            WHERE original.failure_type_desc = base_name AND original.failure_type_code NOT LIKE 'GEN-%') AS target,
           (SELECT count(*) FROM counted_bookings WHERE failed_id = own.failure_type_id) AS booked
    FROM failure_types AS own
    LEFT JOIN failure_clone_check USING (failure_type_id)
)
SELECT failure_type_id, failure_type_code,
       CASE WHEN base_name IS NULL THEN 'kept' WHEN target IS NULL THEN 'no_original' ELSE 'merged' END AS outcome,
       target AS merged_into_id, booked AS bookings_before,
       if(target IS NULL, sum(booked) OVER (PARTITION BY coalesce(target, failure_type_id)), 0)::BIGINT
           AS bookings_after
FROM planned
