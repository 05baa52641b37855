WITH means AS (
    SELECT line_id, production_day, station_id, sum(measured_cs) AS cs, count(*) AS n
    FROM counted_bookings
    JOIN station_lines USING (station_id)
    WHERE measured_cs IS NOT NULL
    GROUP BY ALL
), ordered AS (
    SELECT line_id, production_day, list({id: station_id, cs: cs, n: n} ORDER BY cs / n DESC, station_id) AS pace
    FROM means
    GROUP BY ALL
)
SELECT line_id, production_day, len(pace) AS station_count, pace[1].id AS bottleneck_station_id,
       round(pace[1].cs * 10 // pace[1].n, -1) / 1000 AS bottleneck_cycle_time,
       round(pace[-1].cs * 10 // pace[-1].n, -1) / 1000 AS fastest_cycle_time,
       round(pace[-1].cs * pace[1].n * 100000 // (pace[1].cs * pace[-1].n), -1) / 1000 AS balance_pct
FROM ordered
