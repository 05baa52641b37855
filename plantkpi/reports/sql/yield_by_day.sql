SELECT production_day, station_id, count(*) AS total_bookings, count(*) FILTER (trimmed = 'pass') AS good_count,
       count(*) FILTER (trimmed = 'fail') AS fail_count, count(*) FILTER (trimmed = 'scrap') AS scrap_count,
       round(good_count * 100000 // total_bookings, -1) / 1000 AS yield_pct,
       if(total_bookings < 10, 'LOW_VOLUME', 'NORMAL') AS volume_flag
FROM counted_bookings
GROUP BY production_day, station_id
