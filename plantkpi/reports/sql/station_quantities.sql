-- Each station's counter totals.
SELECT station_id, sum(total_qty) AS made, sum(scrap_qty) AS scrapped, sum(rework_qty) AS reworked,
       sum(total_qty::BIGINT - scrap_qty - rework_qty) AS good
FROM quality_data
GROUP BY ALL
