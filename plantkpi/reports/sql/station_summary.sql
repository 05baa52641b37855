SELECT station_id, count(*) AS total_bookings, count(*) FILTER (trimmed = 'pass') AS good_count,
       count(*) FILTER (trimmed = 'fail') AS fail_count, count(*) FILTER (trimmed = 'scrap') AS scrap_count,
       fail_count + scrap_count AS defect_count,
       count(*) FILTER (trimmed NOT IN ('pass', 'fail', 'scrap')) AS unknown_state_count,
       round(defect_count * 100000 // total_bookings, -1) / 1000 AS defect_rate_pct,
       round(good_count * 100000 // total_bookings, -1) / 1000 AS yield_pct,
       count(measured_cs) AS measured_bookings,
       round(sum(measured_cs) * 10 // measured_bookings, -1) / 1000 AS avg_real_cycle_time,
       round(measured_bookings * 100000 // total_bookings, -1) / 1000 AS cycle_data_coverage_pct
FROM counted_bookings
GROUP BY station_id
