SELECT stations.id AS station_id, name AS station_name, is_active, machine_group_id, cell_id, site_id,
       site_number, company_code_id, line_id, line_name, TIMESTAMP '2025-02-10' AS loaded_at
FROM stations
LEFT JOIN sites ON sites.id = site_id
LEFT JOIN station_lines ON station_lines.station_id = stations.id
