SELECT downtime_type, sum(downtime_hours::DECIMAL(18, 2))::DOUBLE AS total_hours,
       round(60 * sum(downtime_hours::DECIMAL(18, 2)))::BIGINT AS total_minutes,
       printf('%s cost the plant the most time: %d minutes.', downtime_type, total_minutes) AS alert
FROM downtime_by_label
GROUP BY downtime_type
ORDER BY total_hours DESC, downtime_type
LIMIT 1
