-- Every landed booking with what the strict load makes of it.
WITH judged AS (
    SELECT *, CASE WHEN date_of_booking IS NULL THEN 'no_date'
                   WHEN station_id IS NULL THEN 'no_station'
                   WHEN station_id != ALL (SELECT id FROM stations) THEN 'unknown_station'
                   WHEN workorder_id IS NOT NULL AND workorder_id != ALL (SELECT id FROM work_orders)
                       THEN 'unknown_order' END AS fault
    FROM parsed_bookings
)
SELECT *, coalesce(fault, if(row_number() OVER versions = 1, 'loaded', 'repeat')) AS outcome
FROM judged
WINDOW versions AS (PARTITION BY id, station_id, fault ORDER BY created_at)
