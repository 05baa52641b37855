WITH reached AS (
    SELECT *, max(to_us) OVER (PARTITION BY station_id ORDER BY from_us, id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached_us
    FROM counted_stops
), numbered AS (
    SELECT *, count(*) FILTER (from_us > reached_us + 300000000) OVER (PARTITION BY station_id ORDER BY from_us, id)
                  AS episode
    FROM reached
)
SELECT station_id, make_timestamp(min(from_us)) AS episode_start, make_timestamp(max(to_us)) AS episode_end,
       count(*) AS stop_count, count(*) FILTER (epoch_us(created_at) > to_us + 3600000000) AS late_stops,
       sum(greatest(to_us - greatest(from_us, reached_us), 0)) / 1e6 AS stopped_seconds,
       first(condition_type ORDER BY from_us, id) AS first_stop_type
FROM numbered
GROUP BY station_id, episode
