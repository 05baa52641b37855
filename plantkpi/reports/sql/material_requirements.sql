WITH made AS (
    SELECT part_number FROM part_master WHERE list_count([item.component_number FOR item IN bom_items]) > 0
), loops AS (
    SELECT coalesce(list(DISTINCT reached), []) AS on_loops FROM bom_walks WHERE list_contains(passed, reached)
)
SELECT reached AS component_number, count(DISTINCT part_number) AS products,
       count(DISTINCT part_number) FILTER (has_loop) AS looping_products,
       if(bool_or(list_has_any(list_append(passed, reached), on_loops)), NULL, sum(quantity * ordered))
           AS required_quantity,
       coalesce(required_quantity, sum(if(has_loop, 0, quantity * ordered))) AS known_quantity,
       reached NOT IN (SELECT part_number FROM made) AS is_purchased
FROM bom_walks, loops
GROUP BY reached
