SELECT criticality_level, count(station_id) AS nb_stations FROM station_action_plan GROUP BY ALL
