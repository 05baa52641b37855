SELECT station_id, condition_id, event_time, production_day, us / 1e6 AS duration_seconds FROM day_slices
