SELECT station_id, count(*) AS total_bookings, count(*) FILTER (any_case = 'pass') AS good_count,
       count(*) FILTER (any_case = 'fail') AS fail_count, count(*) FILTER (any_case = 'scrap') AS scrap_count,
       fail_count + scrap_count AS defect_count,
       round(defect_count * 100000 // total_bookings, -1) / 1000 AS defect_rate_pct
FROM counted_bookings
GROUP BY station_id
