SELECT line_id, line_name, sum(made)::BIGINT AS total_production, sum(scrapped)::BIGINT AS total_scrap,
       sum(reworked)::BIGINT AS total_rework, sum(good)::BIGINT AS good_qty,
       round(sum(good) * 100000 // nullif(sum(made), 0), -1) / 1000 AS line_quality_rate_pct,
       round(sum(scrapped) * 100000 // nullif(sum(made), 0), -1) / 1000 AS line_scrap_rate_pct
FROM station_quantities
JOIN station_lines USING (station_id)
GROUP BY ALL
