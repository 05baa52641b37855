WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER in_order AS place,
           count(*) FILTER (condition_type = 'Breakdown')
               OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_breakdowns
    FROM counted_stops
    WINDOW in_order AS (PARTITION BY station_id ORDER BY from_us, id)
), breakdowns AS (
    SELECT *, count(*) OVER () AS total FROM numbered WHERE condition_type = 'Breakdown'
), steps AS (
    SELECT breakdowns.id, stop.place, replace(replace(stop.condition_type, '\', '\\'), '>', '\>') AS label
    FROM breakdowns
    JOIN numbered AS stop USING (station_id, earlier_breakdowns)
    WHERE stop.place < breakdowns.place AND breakdowns.from_us - stop.from_us <= 86400000000
), matches AS (
    -- Where each frequent pattern first ends in each history that holds it.
    SELECT id, total, NULL::VARCHAR AS pattern, 0 AS pattern_length, 0::BIGINT AS place FROM breakdowns
    UNION ALL
    SELECT id, total, concat_ws('>', matches.pattern, label), pattern_length + 1, min(steps.place)
    FROM matches
    JOIN steps USING (id)
    WHERE steps.place > matches.place
    GROUP BY id, total, matches.pattern, label, pattern_length
    QUALIFY 100 * count(*) OVER (PARTITION BY matches.pattern, label) >= greatest(500, total)
)
SELECT pattern, pattern_length, count(*) AS support, 100 * count(*) / total AS support_pct
FROM matches
WHERE pattern_length > 0
GROUP BY pattern, pattern_length, total
