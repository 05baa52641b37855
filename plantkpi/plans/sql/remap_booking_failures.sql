SELECT id, station_id, date_of_booking, state, if(failed_id = 31, 52, failed_id) AS failed_id
FROM counted_bookings
