WITH histories AS (
    SELECT tested.production_day, tested.station_id::VARCHAR AS station_id, tested.station_name,
           tested.oee_pct AS actual, list(earlier.oee_pct ORDER BY earlier.production_day DESC) AS past,
           regr_intercept(earlier.oee_pct, earlier.production_day - tested.production_day) AS trend
    FROM oee_daily AS tested
    JOIN oee_daily AS earlier
        ON earlier.station_id = tested.station_id AND earlier.production_day < tested.production_day
    WHERE tested.production_day >= DATE '2025-02-03' AND tested.oee_pct + earlier.oee_pct IS NOT NULL
    GROUP BY ALL
), forecasts AS (
    SELECT production_day, station_id, station_name,
           unnest(['last_value', 'moving_mean', 'linear_trend']) AS model_name, actual,
           unnest([past[1], list_avg(past[:3]), trend]) AS predicted
    FROM histories
    WHERE len(past) >= 2
)
SELECT *, avg(abs(predicted - actual)) OVER model AS mae,
       avg(100 * abs(predicted - actual) / nullif(abs(actual), 0)) OVER model AS mape
FROM forecasts
WINDOW model AS (PARTITION BY station_id, model_name)
