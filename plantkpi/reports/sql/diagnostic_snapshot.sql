WITH tally AS (
    SELECT count(*) FILTER (criticality_level = 'Critical') AS nb_critical,
           count(*) FILTER (criticality_level = 'High') AS nb_high,
           count(*) FILTER (criticality_level = 'Medium') AS nb_medium,
           count(*) FILTER (criticality_level = 'Low') AS nb_low
    FROM station_action_plan
)
SELECT station_name AS critical_station, top_loss_type AS main_loss, top_loss_pct AS main_loss_pct,
       top_failure_group AS main_failure_group, top_failure_pct AS main_failure_pct,
       criticality_level AS criticality, action_rule, recommended_action, tally.*
FROM tally
LEFT JOIN station_action_plan ON triage_rank = 1
