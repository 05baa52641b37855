SELECT station_id, made::BIGINT AS total_production, scrapped::BIGINT AS scrap, reworked::BIGINT AS rework,
       good::BIGINT AS good_qty, round(good * 100000 // nullif(made, 0), -1) / 1000 AS quality_rate_pct,
       round(scrapped * 100000 // nullif(made, 0), -1) / 1000 AS scrap_rate_pct,
       round(reworked * 100000 // nullif(made, 0), -1) / 1000 AS rework_rate_pct
FROM station_quantities
