WITH handled AS (
    SELECT DISTINCT site_id, serial_number_id
    FROM counted_bookings
    LEFT JOIN stations ON stations.id = station_id
    WHERE serial_number_id IS NOT NULL
), sizes AS (
    SELECT site_id, count(*) AS units FROM handled GROUP BY ALL
), common AS (
    SELECT one.site_id, other.site_id AS other_site_id, count(*) AS units
    FROM handled AS one
    JOIN handled AS other USING (serial_number_id)
    GROUP BY ALL
)
SELECT one.site_id, other.site_id AS other_site_id, coalesce(common.units, 0) AS shared_units,
       one.units - shared_units AS only_site_units, one.units + other.units - shared_units AS combined_units
FROM sizes AS one
CROSS JOIN sizes AS other
LEFT JOIN common ON common.site_id IS NOT DISTINCT FROM one.site_id
                AND common.other_site_id IS NOT DISTINCT FROM other.site_id
