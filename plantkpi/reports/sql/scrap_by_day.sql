SELECT production_day, station_id, count(*) AS total_bookings,
       count(*) FILTER (any_case = 'scrap') AS scrap_count,
       round(scrap_count * 100000 // total_bookings, -1) / 1000 AS scrap_rate_pct
FROM counted_bookings
GROUP BY production_day, station_id
