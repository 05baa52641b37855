SELECT created_at::DATE AS landed_day, outcome, count(*) AS row_count FROM screened_bookings GROUP BY ALL
