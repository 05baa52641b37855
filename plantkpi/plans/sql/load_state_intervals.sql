WITH closed AS (
    SELECT *, coalesce(to_us, lead(from_us) OVER timeline, from_us) AS end_us
    FROM parsed_states
    SEMI JOIN stations ON stations.id = station_id
    SEMI JOIN machine_conditions ON machine_conditions.id = condition_id
    WHERE from_us IS NOT NULL
    WINDOW timeline AS (PARTITION BY station_id ORDER BY from_us, id, created_at)
)
SELECT make_timestamp(from_us) AS event_time, station_id, condition_id, make_timestamp(end_us) AS end_time,
       (greatest(end_us - from_us, 0) + 500000) // 1000000 AS duration_seconds, id AS source_event_id
FROM closed
QUALIFY row_number() OVER (PARTITION BY from_us, station_id, condition_id ORDER BY id, created_at, end_us) = 1
