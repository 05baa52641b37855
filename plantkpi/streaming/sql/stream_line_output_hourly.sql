SELECT line_id, date_trunc('hour', date_of_booking) AS hour_start, count(*) AS total_production,
       count(*) FILTER (any_case = 'scrap') AS total_scrap, count(*) FILTER (any_case = 'fail') AS total_rework,
       total_production - total_scrap - total_rework AS good_qty
FROM counted_bookings
JOIN station_lines USING (station_id)
GROUP BY line_id, hour_start
