-- Every landed state with two readable times, with its class and its length in microseconds.
WITH classes(condition_class, codes) AS (
    VALUES ('BREAKDOWN', [5, 6, 7]), ('SETUP', [8]), ('WAITING', [9]), ('MICRO_STOP', [10, 12]),
           ('PLANNED_STOP', [11, 13, 14, 15, 16]), ('RUN', [17])
)
SELECT id, station_id, condition_id, condition_class, to_us - from_us AS us
FROM parsed_states
LEFT JOIN (SELECT condition_class, unnest(codes) AS condition_id FROM classes) USING (condition_id)
WHERE us IS NOT NULL
