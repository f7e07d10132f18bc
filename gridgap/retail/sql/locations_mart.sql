SELECT COLUMNS('^(id|name)$') AS "location_\1", tax_rate, opened_at::DATE AS opened_date FROM raw_stores
