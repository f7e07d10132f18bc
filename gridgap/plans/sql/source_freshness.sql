WITH newest(table_name, loaded_at_column, max_loaded_at) AS (
    SELECT 'raw_orders', 'ordered_at', max(ordered_at) FROM raw_orders
    UNION ALL SELECT 'raw_stores', 'opened_at', max(opened_at) FROM raw_stores
    UNION ALL SELECT 'raw_indicators', 'ingested_at', max(ingested_at) FROM raw_indicators
    UNION ALL SELECT 'raw_climate', 'ingested_at', max(ingested_at) FROM raw_climate
    UNION ALL SELECT 'raw_displacement', 'ingested_at', max(ingested_at) FROM raw_displacement
)
SELECT *, (epoch_us(TIMESTAMP '2026-06-10') - epoch_us(max_loaded_at)) // 1000000 AS age_seconds FROM newest
