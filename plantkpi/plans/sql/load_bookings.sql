SELECT * EXCLUDE (cycle_cs, production_day, measured_cs, any_case, trimmed) FROM counted_bookings
