WITH figures AS (
    SELECT station_id, 'dashboard' AS model, oee_pct FROM oee_daily
    UNION ALL SELECT station_id, 'mart', oee_pct FROM oee_daily_trend
    UNION ALL SELECT station_id, 'quantity', trs_oee_pct FROM oee_by_station
), means AS (
    SELECT station_id, model, round(sum((oee_pct * 1000)::BIGINT) // count(oee_pct), -1) AS mean
    FROM figures
    GROUP BY ALL
)
SELECT station_id, max(mean) FILTER (model = 'dashboard') / 1000 AS dashboard_oee_pct,
       max(mean) FILTER (model = 'mart') / 1000 AS mart_oee_pct,
       max(mean) FILTER (model = 'quantity') / 1000 AS quantity_oee_pct, count(mean)::INT AS model_count,
       if(count(mean) > 1, (max(mean) - min(mean)) / 1000, NULL) AS spread_pct
FROM means
GROUP BY station_id
