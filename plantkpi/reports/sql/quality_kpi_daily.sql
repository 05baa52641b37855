SELECT production_day, station_id, coalesce(name, 'Station ' || station_id) AS station_name,
       count(*) AS total_bookings, count(*) FILTER (state = 'pass') AS good_count,
       count(*) FILTER (state = 'fail') AS fail_count, count(*) FILTER (state = 'scrap') AS scrap_count,
       fail_count + scrap_count AS defect_count,
       round(good_count * 100000 // total_bookings, -1) / 1000 AS quality_pct,
       round(defect_count * 100000 // total_bookings, -1) / 1000 AS defect_rate_pct,
       round(scrap_count * 100000 // total_bookings, -1) / 1000 AS scrap_rate_pct
FROM counted_bookings
LEFT JOIN stations ON stations.id = station_id
GROUP BY production_day, station_id, name
