SELECT station_name, count(*) AS row_count, min(oee_pct) AS min_oee, max(oee_pct) AS max_oee,
       sum((oee_pct * 100)::BIGINT) / (100 * count(oee_pct)) AS mean_oee
FROM oee_daily
GROUP BY ALL
