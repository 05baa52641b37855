WITH stops AS (
    SELECT station_id, make_timestamp(to_us) AS date_of_booking, arg_max(condition_type, id) AS last_stop_type
    FROM counted_states
    WHERE us > 0 AND condition_type != 'Running'
    GROUP BY ALL
)
SELECT station_id, last_stop_type, count(*) AS total_bookings,
       count(*) FILTER (state = 'fail' OR state = 'scrap') AS defect_count,
       round(defect_count * 100000 // total_bookings, -1) / 1000 AS defect_rate_pct
FROM counted_bookings
ASOF LEFT JOIN stops USING (station_id, date_of_booking)
GROUP BY station_id, last_stop_type
