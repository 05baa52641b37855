SELECT * EXCLUDE (us), condition_class = 'RUN' AS is_run, condition_class = 'BREAKDOWN' AS is_failure,
       condition_class = 'PLANNED_STOP' AS is_planned_stop, condition_class = 'SETUP' AS is_setup,
       condition_class = 'MICRO_STOP' AS is_micro_stop, condition_class = 'WAITING' AS is_waiting,
       us / 1e6 AS duration_s
FROM classified_time
