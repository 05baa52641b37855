WITH fresh AS (
    -- The part of each state that no earlier state of its station and label covers.
    SELECT station_id, condition_type, to_us,
           greatest(from_us, max(to_us) OVER (PARTITION BY station_id, condition_type ORDER BY from_us, id
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS since_us
    FROM counted_states
    WHERE us > 0 AND condition_type != 'Running'
    QUALIFY since_us < to_us
), waits AS (
    SELECT *, sum(to_us - since_us) OVER (PARTITION BY station_id) / 1e6 AS waiting_seconds
    FROM fresh
    WHERE condition_type = 'Waiting'
), neighbours AS (
    SELECT DISTINCT own.station_id, other.station_id AS neighbour_station_id
    FROM station_lines AS own
    JOIN station_lines AS other ON other.line_id = own.line_id AND other.station_id != own.station_id
)
SELECT waits.station_id, neighbour_station_id, stops.condition_type AS stop_type,
       sum(least(waits.to_us, stops.to_us) - greatest(waits.since_us, stops.since_us)) / 1e6 AS overlap_seconds,
       waiting_seconds, 100 * overlap_seconds / waiting_seconds AS overlap_pct
FROM waits
JOIN neighbours USING (station_id)
JOIN fresh AS stops ON stops.station_id = neighbour_station_id AND stops.condition_type != 'Waiting'
                   AND stops.since_us < waits.to_us AND waits.since_us < stops.to_us
GROUP BY waits.station_id, neighbour_station_id, stop_type, waiting_seconds
