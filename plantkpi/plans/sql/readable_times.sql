-- Every landed text that is a readable time, with its instant in microseconds since 1970.
WITH texts AS (
    SELECT unnest([date_from, date_to]) AS written FROM machine_condition_data
    UNION
    SELECT unnest([startdate, deliverydate, workplan_valid_from,
                   aps_planning_start_date, aps_planning_stamp, aps_planning_end_date])
    FROM work_orders
), fields AS (
    SELECT written, unnest(regexp_extract(
        trim(written, ' '),
        '^(\d{4}-\d\d-\d\d)(?:[ T]([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(?:\.(\d{1,6}))?'
            || '(?:Z|([+-])(\d\d)(?::([0-5]\d))?)?)?$',
        ['ymd', 'hh', 'mm', 'ss', 'fraction', 'zone_sign', 'zone_hh', 'zone_mm']))
    FROM texts
), numbers AS (
    SELECT written,
           try_cast(ymd AS DATE) AS calendar_day,
           ('0' || hh)::BIGINT * 3600 + ('0' || mm)::BIGINT * 60 + ('0' || ss)::BIGINT AS clock_s,
           rpad(fraction, 6, '0')::BIGINT AS fraction_us,
           if(zone_sign = '-', -1, 1) * (('0' || zone_hh)::BIGINT * 3600 + ('0' || zone_mm)::BIGINT * 60) AS zone_s
    FROM fields
)
SELECT written, epoch_us(calendar_day) + (clock_s - zone_s) * 1000000 + fraction_us AS us
FROM numbers
WHERE year(calendar_day) BETWEEN 1900 AND 2999 AND abs(zone_s) <= 14 * 3600
