SELECT production_day, line_id, line_name, count(*) AS total_production,
       count(*) FILTER (any_case = 'scrap') AS total_scrap, count(*) FILTER (any_case = 'fail') AS total_rework,
       total_production - total_scrap - total_rework AS good_qty,
       round(good_qty * 100000 // total_production, -1) / 1000 AS line_quality_rate_pct,
       round(total_scrap * 100000 // total_production, -1) / 1000 AS line_scrap_rate_pct
FROM counted_bookings
JOIN station_lines USING (station_id)
GROUP BY production_day, line_id, line_name
