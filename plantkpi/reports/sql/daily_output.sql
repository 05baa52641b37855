-- The plant's counter totals per day.
SELECT event_time::DATE AS production_day, sum(total_qty)::BIGINT AS total_production,
       sum(scrap_qty)::BIGINT AS total_scrap
FROM quality_data
WHERE event_time IS NOT NULL
GROUP BY ALL
