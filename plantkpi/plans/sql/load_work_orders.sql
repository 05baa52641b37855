SELECT * EXCLUDE (created_at) REPLACE (
    (SELECT make_timestamp(us) FROM readable_times WHERE written = startdate) AS startdate,
    (SELECT make_timestamp(us) FROM readable_times WHERE written = deliverydate) AS deliverydate,
    (SELECT make_timestamp(us) FROM readable_times WHERE written = workplan_valid_from) AS workplan_valid_from,
    (SELECT make_timestamp(us) FROM readable_times WHERE written = aps_planning_start_date) AS aps_planning_start_date,
    (SELECT make_timestamp(us) FROM readable_times WHERE written = aps_planning_stamp) AS aps_planning_stamp,
    (SELECT make_timestamp(us) FROM readable_times WHERE written = aps_planning_end_date) AS aps_planning_end_date,
    try_cast(regexp_extract(site_id, '^ *(\d{1,18}) *$', 1) AS BIGINT) AS site_id)
FROM work_orders
QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at) = 1
