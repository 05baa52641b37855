-- Each station once per line it serves, with the least name given for that line.
SELECT DISTINCT station_id, line_id, min(line_name) OVER (PARTITION BY line_id) AS line_name
FROM (SELECT id AS station_id, unnest(on_lines, recursive := true) FROM stations)
WHERE line_id IS NOT NULL
