WITH sightings AS (
    SELECT DISTINCT id AS workorder_id, created_at, part_number, workorder_qty, status,
           make_timestamp(starting.us) AS startdate, make_timestamp(delivering.us) AS deliverydate
    FROM work_orders AS landed
    LEFT JOIN readable_times AS starting ON starting.written = landed.startdate
    LEFT JOIN readable_times AS delivering ON delivering.written = landed.deliverydate
), openings AS (
    SELECT *, (part_number, workorder_qty, status, startdate, deliverydate) AS tracked
    FROM sightings
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY workorder_id ORDER BY created_at)
)
SELECT workorder_id, row_number() OVER versions::INT AS version_no, created_at AS valid_from,
       lead(created_at) OVER versions AS valid_to, part_number, workorder_qty, status, startdate, deliverydate,
       (deliverydate::DATE - first(deliverydate::DATE) OVER versions)::INT AS delivery_shift_days
FROM openings
WINDOW versions AS (PARTITION BY workorder_id ORDER BY created_at)
