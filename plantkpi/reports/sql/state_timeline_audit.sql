WITH edges AS (
    SELECT station_id, production_day, unnest([from_us, to_us]) AS moment, unnest([1, -1]) AS step FROM day_slices
), stretches AS (
    SELECT *, sum(step) OVER sweep AS depth, lead(moment) OVER sweep - moment AS us
    FROM edges
    WINDOW sweep AS (PARTITION BY station_id, production_day ORDER BY moment, step ROWS UNBOUNDED PRECEDING)
), days AS (
    SELECT station_id, production_day, count(*) // 2 AS interval_count, sum(depth * us) AS recorded,
           sum(us) FILTER (depth > 0) AS covered
    FROM stretches
    GROUP BY ALL
)
SELECT station_id, production_day, interval_count, recorded / 1e6 AS recorded_seconds,
       covered / 1e6 AS covered_seconds, (recorded - covered) / 1e6 AS overlap_seconds,
       (86400000000 - covered) / 1e6 AS gap_seconds
FROM days
