WITH regraded AS (
    SELECT * EXCLUDE (criticality_level),
           list_position([mean_oee < 66 OR top_loss_pct >= 24, mean_oee < 68 OR top_loss_pct >= 23,
                          mean_oee < 69 OR top_loss_pct >= 21, true], true) AS grade,
           coalesce(printf('%.2f%%', top_loss_pct), 'an unknown share') AS loss_share,
           printf('%.2f%%', top_failure_pct) AS failure_share
    FROM failure_loss_diagnostic
)
SELECT station_id, station_name, ['Critical', 'High', 'Medium', 'Low'][grade] AS criticality_level,
       top_failure_group, top_failure_pct, top_loss_type, top_loss_pct,
       list_position([
           grade = 1 AND top_loss_type = 'Waiting', grade = 2 AND top_loss_type = 'Waiting',
           top_loss_type = 'Rate Deviation & Others', top_loss_type = 'Breakdown',
           top_loss_type = 'Part Shortage', grade <= 2 AND top_failure_group = 'Solder Fillet',
           top_failure_group = 'Bridging', top_failure_group = 'Upside Down',
           top_loss_type = 'Setup', top_loss_type = 'Cleaning', grade = 4, true], true) AS action_rule,
       ['Act today: waiting is ' || loss_share || ' of lost time. Review the schedule, staffing and supply.',
        'Waiting is ' || loss_share || ' of lost time. Smooth the flow to this station with pull signals.',
        'Running off pace is ' || loss_share || ' of lost time. Check the settings and coach the operators.',
        'Breakdowns are ' || loss_share || ' of lost time. Inspect the machine and service it more often.',
        'Parts run out here. Raise reorder points and chase suppliers.',
        'Poor solder joints are ' || failure_share || ' of failures. Check the reflow profile and the paste.',
        'Solder bridges are ' || failure_share || ' of failures. Check the stencil and the print alignment.',
        'Flipped parts are ' || failure_share || ' of failures. Check the feeders and the placement program.',
        'Changeovers take long. Prepare them while the machine still runs.',
        'Cleaning takes long. Review how often and how it is done.',
        'Running well. Share its practice with the other stations.',
        'No single cause stands out. Keep watching the trend.'][action_rule] AS recommended_action,
       row_number() OVER (ORDER BY grade, top_loss_pct DESC NULLS FIRST, station_id) AS triage_rank
FROM regraded
