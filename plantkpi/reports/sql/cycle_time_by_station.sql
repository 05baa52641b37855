SELECT station_id, count(*) AS total_bookings, count(measured_cs) AS measured_bookings,
       round(sum(measured_cs) * 10 // count(measured_cs), -1) / 1000 AS avg_real_cycle_time,
       min(measured_cs) / 100 AS min_real_cycle_time, max(measured_cs) / 100 AS max_real_cycle_time
FROM counted_bookings
GROUP BY ALL
