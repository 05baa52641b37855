SELECT failure_type_id, merged.failure_type_code,
       if(merged.outcome = 'merged', 'merged_clone', 'unused_orphan') AS reason, merged_into_id,
       (SELECT count(*) FROM bookings WHERE failed_id = merged.failure_type_id) AS landed_bookings
FROM merge_failure_clones AS merged
JOIN repair_orphan_failure_types AS repaired USING (failure_type_id)
WHERE merged.outcome = 'merged' OR repaired.outcome = 'deleted'
