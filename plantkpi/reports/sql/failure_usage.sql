SELECT failed_id, failure_type_code, failure_type_desc, usage_count
FROM (SELECT failed_id, count(failed_id) AS usage_count FROM counted_bookings GROUP BY ALL)
LEFT JOIN failure_types ON failure_type_id = failed_id
WHERE usage_count > 0
