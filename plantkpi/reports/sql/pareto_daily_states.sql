WITH shares AS (
    SELECT *, round(us // 3600000, -1) AS millihours,
           round(us * 100000 // nullif(sum(us) OVER (PARTITION BY station_id, production_day), 0), -1) AS share
    FROM label_days
)
SELECT station_id, production_day, label AS loss_type, station_name, millihours / 1000 AS loss_hours,
       share / 1000 AS loss_pct, sum(share) OVER ranking / 1000 AS cumulative_pct,
       (row_number() OVER ranking)::INT AS pareto_rank, coalesce(cumulative_pct <= 80, false) AS is_critical
FROM shares
WINDOW ranking AS (PARTITION BY station_id, production_day ORDER BY millihours DESC, label)
