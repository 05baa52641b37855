SELECT part_number, reached AS component_number, min(len(passed))::INT AS min_depth,
       if(has_loop, NULL, sum(quantity)) AS quantity_per_unit, quantity_per_unit * ordered AS required_quantity,
       has_loop
FROM bom_walks
GROUP BY part_number, reached, ordered, has_loop
