SELECT count(*) AS total_rows,
       count(oee_pct) FILTER (least(availability_pct, performance_pct, quality_pct, oee_pct) > 0) AS complete_rows,
       count(DISTINCT station_name) AS station_names, count(DISTINCT station_id) AS station_ids,
       count(DISTINCT production_day) AS day_count, min(production_day) AS first_day,
       max(production_day) AS last_day, count(*) FILTER (oee_pct = 0) AS zero_rows,
       count(*) FILTER (0 < oee_pct AND oee_pct <= 10) AS very_low_rows,
       count(*) FILTER (10 <= oee_pct AND oee_pct <= 50) AS low_rows,
       count(*) FILTER (50 <= oee_pct AND oee_pct <= 85) AS normal_rows,
       count(*) FILTER (85 < oee_pct) AS excellent_rows
FROM oee_daily
