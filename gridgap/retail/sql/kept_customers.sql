FROM (SELECT DISTINCT * FROM raw_customers) QUALIFY count(id) OVER (PARTITION BY id) = 1
