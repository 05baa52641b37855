-- Every landed state, with each end in microseconds where it is readable.
SELECT landed.*, opening.us AS from_us, closing.us AS to_us, make_timestamp(opening.us)::DATE AS production_day
FROM machine_condition_data AS landed
LEFT JOIN readable_times AS opening ON opening.written = date_from
LEFT JOIN readable_times AS closing ON closing.written = date_to
