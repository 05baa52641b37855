SELECT station_id, failure_count,
       round(planned // 3600000, -1) / 1000 AS planned_production_hours,
       round(run // 3600000, -1) / 1000 AS run_hours,
       round(broken // 3600000, -1) / 1000 AS breakdown_hours,
       round(setup // 3600000, -1) / 1000 AS setup_hours,
       round(micro // 3600000, -1) / 1000 AS micro_stop_hours,
       round(waiting // 3600000, -1) / 1000 AS waiting_hours,
       round(run * 100000 // nullif(planned, 0), -1) / 1000 AS availability_oee_pct,
       round(run // (failures * 3600000), -1) / 1000 AS mtbf_hours,
       round(broken // (failures * 3600000), -1) / 1000 AS mttr_hours,
       round(run * 100000 // cycles, -1) / 1000 AS availability_reliability_pct,
       round(failures * 3600000000 * 100000 // nullif(run, 0), -1) / 100000 AS failure_rate_per_hour,
       round((run * cycles - run * planned) * 100000 // (planned * cycles), -1) / 1000 AS availability_gap_pct,
       round(round(run // 3600000, -1) * 100000 // nullif(round(planned // 3600000, -1), 0), -1) / 1000
           AS machine_efficiency_pct
FROM (
    SELECT *, nullif(failure_count, 0)::HUGEINT AS failures, run + nullif(broken, 0) AS cycles
    FROM positive_class_time
)
