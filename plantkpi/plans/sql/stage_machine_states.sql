SELECT id, station_id, condition_id, condition_type,
       make_timestamp(from_us) AS date_from, make_timestamp(to_us) AS date_to, us / 1e6 AS duration_seconds
FROM counted_states
