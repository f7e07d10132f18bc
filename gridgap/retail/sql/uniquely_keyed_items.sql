FROM (SELECT DISTINCT * FROM raw_items) QUALIFY count(id) OVER (PARTITION BY id) = 1
