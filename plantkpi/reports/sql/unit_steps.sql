-- Each booking of a unit, with the one before it.
SELECT *, row_number() OVER unit AS step, trimmed IN ('fail', 'scrap') AS is_defect,
       lag(station_id) OVER unit AS came_from, lag(trimmed) OVER unit AS came_as,
       epoch_us(date_of_booking) - lag(epoch_us(date_of_booking)) OVER unit AS us
FROM counted_bookings
WHERE workorder_id IS NOT NULL AND serial_number_id IS NOT NULL
WINDOW unit AS (PARTITION BY workorder_id, serial_number_id ORDER BY date_of_booking, id)
