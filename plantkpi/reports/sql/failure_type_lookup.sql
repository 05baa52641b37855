SELECT failure_type_id, failure_type_code, failure_type_desc, count(id) AS usage_count
FROM failure_types
LEFT JOIN counted_bookings ON failed_id = failure_type_id
WHERE failure_type_desc = 'Insufficient Solder'
GROUP BY ALL
