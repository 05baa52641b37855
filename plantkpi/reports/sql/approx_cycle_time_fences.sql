WITH quartiles AS (
    SELECT station_id, quantile_disc(measured_cs, [0.25, 0.5, 0.75]) AS q FROM counted_bookings GROUP BY ALL
)
SELECT station_id, count(*) AS measured_bookings, q[1] / 100 AS q1, q[2] / 100 AS median_cycle_time,
       q[3] / 100 AS q3,
       count(*) FILTER (2 * measured_cs NOT BETWEEN 5 * q[1] - 3 * q[3] AND 5 * q[3] - 3 * q[1]) AS outlier_count
FROM counted_bookings
JOIN quartiles USING (station_id)
WHERE measured_cs IS NOT NULL
GROUP BY station_id, q
