-- Every landed booking, with its UTC time and its cycle time in hundredths of a second where readable.
SELECT * REPLACE (make_timestamp(epoch_us(date_of_booking)) AS date_of_booking,
                  make_timestamp(epoch_us(created_at)) AS created_at),
       round(100 * try_cast(regexp_extract(real_cycle_time, '^ *(-?\d{1,7}(\.\d{1,6})?) *$', 1)
                            AS DECIMAL(18, 6)))::BIGINT AS cycle_cs
FROM bookings
