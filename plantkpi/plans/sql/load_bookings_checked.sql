SELECT id AS booking_id, workorder_id, station_id, failed_id::VARCHAR AS failed_id,
       serial_number_id::VARCHAR AS serial_number_id, date_of_booking, state, mesure_id::VARCHAR AS mesure_id,
       cycle_cs / 100 AS real_cycle_time, booking_type
FROM screened_bookings
WHERE outcome = 'loaded'
