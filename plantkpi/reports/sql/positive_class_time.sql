-- Each station's microseconds per class, over intervals of positive length.
SELECT station_id, count(*) FILTER (condition_class = 'BREAKDOWN') AS failure_count,
       sum(if(condition_class = 'PLANNED_STOP', 0, us)) AS planned,
       sum(if(condition_class = 'RUN', us, 0)) AS run, sum(if(condition_class = 'BREAKDOWN', us, 0)) AS broken,
       sum(if(condition_class = 'SETUP', us, 0)) AS setup, sum(if(condition_class = 'MICRO_STOP', us, 0)) AS micro,
       sum(if(condition_class = 'WAITING', us, 0)) AS waiting
FROM classified_time
WHERE us > 0
GROUP BY station_id
