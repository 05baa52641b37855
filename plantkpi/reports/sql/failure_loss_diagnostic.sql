WITH means AS (
    SELECT station_id, station_name, sum((oee_pct * 100)::BIGINT) / (100 * count(oee_pct)) AS mean_oee
    FROM oee_daily
    GROUP BY ALL
), commonest AS (
    SELECT station_id, failure_group_name AS top_failure_group, count(*) AS top_failure_count,
           round(count(*) * 100000 // sum(count(*)) OVER (PARTITION BY station_id), -1) / 1000 AS top_failure_pct
    FROM counted_bookings
    JOIN failure_types ON failure_type_id = failed_id
    JOIN failure_groups ON failure_groups.id = failure_group_id
    WHERE state = 'fail' OR state = 'scrap'
    GROUP BY station_id, failure_group_name
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY count(*) DESC, failure_group_name) = 1
), longest AS (
    SELECT station_id, label AS top_loss_type, round(sum(us) // 3600000, -1) / 1000 AS top_loss_hours,
           round(sum(us) * 100000 // nullif(sum(sum(us)) OVER (PARTITION BY station_id), 0), -1) / 1000
               AS top_loss_pct
    FROM label_days
    WHERE label != 'Running' AND label != 'Micro Stop'
    GROUP BY station_id, label
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY sum(us) DESC, label) = 1
)
SELECT *,
       ['Critical', 'High', 'Medium', 'Low'][1 + len([floor FOR floor IN [40, 60, 75] IF mean_oee >= floor])]
           AS criticality_level,
       concat_ws(' ',
           coalesce('Mean OEE is ' || round(mean_oee::DECIMAL(30, 9), 2) || '%.', 'OEE is unknown.'),
           coalesce('Its commonest failure is ' || top_failure_group || printf(' (%.2f%%).', top_failure_pct),
                    'No failures were traced.'),
           coalesce('Its largest loss is ' || top_loss_type || printf(', %.2f hours', top_loss_hours)
                    || coalesce(printf(' (%.2f%%)', top_loss_pct), '') || '.', 'No losses were recorded.')
       ) AS diagnosis
FROM means
LEFT JOIN commonest USING (station_id)
LEFT JOIN longest USING (station_id)
