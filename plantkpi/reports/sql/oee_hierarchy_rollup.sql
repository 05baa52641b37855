WITH placed AS (
    SELECT unnest(['machine_group', 'cell', 'site', 'company', 'total']) AS unit_level,
           unnest([machine_group_id, cell_id, site_id, company_code_id, NULL]) AS unit_id,
           date_trunc('week', production_day)::DATE AS production_week, station_id, oee_pct
    FROM oee_daily
    LEFT JOIN stations ON stations.id = station_id
    LEFT JOIN sites ON sites.id = site_id
    WHERE oee_pct IS NOT NULL
)
SELECT unit_level, unit_id, production_week, count(DISTINCT station_id) AS station_count,
       count(*) AS station_days, min(oee_pct) AS min_oee_pct, max(oee_pct) AS max_oee_pct,
       round(sum((oee_pct * 1000)::BIGINT) // count(*), -1) / 1000 AS mean_oee_pct
FROM placed
GROUP BY ALL
