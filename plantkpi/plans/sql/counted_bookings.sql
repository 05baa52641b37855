-- The earliest version of each booking that has a station and a date.
SELECT *, date_of_booking::DATE AS production_day, if(cycle_cs > 0, cycle_cs, NULL) AS measured_cs,
       lower(state) AS any_case, lower(trim(state, ' ')) AS trimmed
FROM parsed_bookings
WHERE station_id IS NOT NULL AND date_of_booking IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at) = 1
