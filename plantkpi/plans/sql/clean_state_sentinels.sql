SELECT * REPLACE (nullif(date_from, 'NULL') AS date_from, nullif(date_to, 'NULL') AS date_to,
                  make_timestamp(epoch_us(created_at)) AS created_at)
FROM machine_condition_data
