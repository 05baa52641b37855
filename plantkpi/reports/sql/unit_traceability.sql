WITH marked AS (
    SELECT *, step = max(step) OVER (PARTITION BY workorder_id, serial_number_id, station_id) AS is_final
    FROM unit_steps
)
SELECT workorder_id, serial_number_id, count(*) AS booking_count,
       string_agg(station_id::VARCHAR, '>' ORDER BY step) FILTER (came_from IS DISTINCT FROM station_id) AS route,
       make_timestamp(min(epoch_us(date_of_booking))) AS first_booked_at,
       coalesce(sum(us), 0) / 1e6 AS lead_time_seconds,
       CASE WHEN count(*) FILTER (trimmed = 'scrap') > 0 THEN 'scrapped'
            WHEN count(*) FILTER (is_final AND trimmed = 'fail') > 0 THEN 'failed'
            WHEN count(*) FILTER (is_final AND trimmed = 'pass') = count(DISTINCT station_id) THEN 'good'
            ELSE 'unknown' END AS verdict,
       first(station_id ORDER BY step) FILTER (is_defect) AS first_defect_station_id,
       first(failed_id ORDER BY step) FILTER (is_defect) AS first_failed_id,
       count(*) FILTER (came_as IN ('fail', 'scrap') AND came_from != station_id) > 0 AS escaped
FROM marked
GROUP BY workorder_id, serial_number_id
