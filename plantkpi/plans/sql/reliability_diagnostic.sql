WITH summed AS (
    SELECT station_id, loss_type, sum((loss_hours * 100)::BIGINT) AS lost FROM pareto_daily_mixed GROUP BY ALL
), largest AS (
    SELECT station_id, loss_type AS top_loss_type,
           round(lost * 100000 // nullif(sum(lost) OVER (PARTITION BY station_id), 0), -1) / 1000 AS top_loss_pct,
           (row_number() OVER (PARTITION BY station_id ORDER BY lost DESC, loss_type))::INT AS pareto_rank
    FROM summed
    QUALIFY pareto_rank = 1
)
SELECT station_id, mtbf_hours, top_loss_type, top_loss_pct, pareto_rank,
       CASE WHEN mtbf_hours < 1 THEN 'Critical' WHEN mtbf_hours < 4 THEN 'High'
            WHEN mtbf_hours < 8 THEN 'Medium' ELSE 'Low' END AS criticality_level,
       coalesce(printf('Runs %.2f hours between failures.', mtbf_hours), 'Has never failed.') || ' '
           || coalesce('Its largest loss is ' || top_loss_type || coalesce(printf(' (%.2f%%)', top_loss_pct), '')
                       || '.', 'No losses were recorded.') AS diagnosis
FROM station_mtbf_mttr
LEFT JOIN largest USING (station_id)
