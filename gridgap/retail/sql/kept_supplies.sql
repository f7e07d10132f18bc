FROM (SELECT DISTINCT * FROM raw_supplies)
QUALIFY count(*) OVER (PARTITION BY ifnull(id, '(null)') || '-' || ifnull(sku, '(null)')) = 1
