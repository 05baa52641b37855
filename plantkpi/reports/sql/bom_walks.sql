WITH RECURSIVE links AS (
    SELECT part_number AS parent, component_number AS child, coalesce(quantity, 0)::DOUBLE AS each
    FROM (SELECT part_number, unnest(bom_items, recursive := true) FROM part_master)
    WHERE component_number IS NOT NULL
), demand AS (
    SELECT part_number, coalesce(sum(workorder_qty), 0)::DOUBLE AS ordered FROM load_work_orders GROUP BY ALL
), walks AS (
    -- Every path from a product, followed until it comes back to a part it has passed.
    SELECT part_number, ordered, child AS reached, [part_number] AS passed, each AS quantity
    FROM demand
    JOIN links ON parent = part_number
    UNION ALL
    SELECT part_number, ordered, child, list_append(passed, reached), quantity * each
    FROM walks
    JOIN links ON parent = reached
    WHERE NOT list_contains(passed, reached)
)
SELECT *, bool_or(list_contains(passed, reached)) OVER (PARTITION BY part_number) AS has_loop FROM walks
