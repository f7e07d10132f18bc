SELECT md5(ifnull(id, '_dbt_utils_surrogate_key_null_') || '-'
           || ifnull(sku, '_dbt_utils_surrogate_key_null_')) AS supply_uuid,
       id AS supply_id, sku AS product_id, name AS supply_name, (cost * 0.01)::DECIMAL(16, 2) AS supply_cost,
       perishable AS is_perishable_supply
FROM raw_supplies
