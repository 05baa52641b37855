WITH attempts AS (
    SELECT *, row_number() OVER (PARTITION BY workorder_id, serial_number_id, station_id
                                 ORDER BY date_of_booking, id) AS attempt
    FROM counted_bookings
    WHERE workorder_id IS NOT NULL AND serial_number_id IS NOT NULL
)
SELECT workorder_id, count(DISTINCT serial_number_id) AS unit_count,
       unit_count - count(DISTINCT serial_number_id) FILTER (attempt = 1 AND (trimmed = 'pass') IS NOT TRUE)
           AS first_pass_units,
       count(DISTINCT serial_number_id) FILTER (attempt = 2) AS retested_units,
       count(DISTINCT serial_number_id) FILTER (trimmed = 'scrap') AS scrapped_units,
       round(first_pass_units * 100000 // unit_count, -1) / 1000 AS first_pass_yield_pct
FROM attempts
GROUP BY workorder_id
