-- The part of each interval that falls on each day, from its start up to its end in microseconds.
WITH spans AS (
    SELECT *, unnest(range(event_time::DATE::TIMESTAMP, end_time, INTERVAL 1 DAY)) AS midnight
    FROM load_state_intervals
    WHERE end_time > event_time
)
SELECT station_id, condition_id, event_time, midnight::DATE AS production_day,
       epoch_us(greatest(event_time, midnight)) AS from_us,
       epoch_us(least(end_time, midnight + INTERVAL 1 DAY)) AS to_us, to_us - from_us AS us
FROM spans
