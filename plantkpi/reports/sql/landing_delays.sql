WITH delays AS (
    SELECT 'bookings' AS feed, production_day, epoch_us(created_at) AS landed_us,
           landed_us - epoch_us(date_of_booking) AS us
    FROM counted_bookings
    UNION ALL
    SELECT 'machine_condition_data', production_day, epoch_us(created_at), epoch_us(created_at) - from_us
    FROM counted_states
)
SELECT feed, production_day, count(*) AS row_count, count(*) FILTER (us > 86400000000) AS late_rows,
       round(sum(us) // (count(*) * 3600000), -1) / 1000 AS mean_delay_hours,
       round(max(us) // 3600000, -1) / 1000 AS max_delay_hours, make_timestamp(max(landed_us)) AS last_landed_at
FROM delays
GROUP BY ALL
