WITH tally AS (
    SELECT station_id, count(*) AS n, count(*) FILTER (deliverydate >= TIMESTAMP '2025-02-10') AS due,
           count(*) FILTER (deliverydate < TIMESTAMP '2025-02-10') AS overdue
    FROM workorder_status
    GROUP BY ALL
)
SELECT 'station' AS row_kind, station_id, n AS total_orders, due AS orders_on_time, overdue AS delayed_orders,
       round(due * 100000 // n, -1) / 1000 AS planning_respect_pct
FROM tally
UNION ALL
SELECT 'plant', NULL, count(*), sum(due)::BIGINT, sum(overdue)::BIGINT,
       round(sum(due) * 100000 // sum(n), -1) / 1000
FROM tally
