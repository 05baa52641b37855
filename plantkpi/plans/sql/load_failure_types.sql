SELECT failure_type_id, failure_type_code, failure_type_desc, sites.id AS site_id, failure_group_id
FROM failure_types AS landed
SEMI JOIN failure_groups ON failure_groups.id = failure_group_id
LEFT JOIN sites ON sites.id = try_cast(regexp_extract(landed.site_id, '^ *(\d{1,18}) *$', 1) AS BIGINT)
WHERE landed.site_id IS NULL OR sites.id IS NOT NULL
