WITH covered AS (
    SELECT DISTINCT booked.id, booked.station_id, state, condition_type
    FROM counted_bookings AS booked
    LEFT JOIN (SELECT * FROM counted_states WHERE condition_type IS NOT NULL) AS logged
        ON logged.station_id = booked.station_id
        AND from_us <= epoch_us(date_of_booking) AND epoch_us(date_of_booking) < to_us
)
SELECT station_id, condition_type, count(*) AS total_bookings,
       count(*) FILTER (state = 'fail' OR state = 'scrap') AS defect_count,
       round(defect_count * 100000 // total_bookings, -1) / 1000 AS defect_rate_pct
FROM covered
GROUP BY station_id, condition_type
