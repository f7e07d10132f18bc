-- uses: decode_indicator_payloads
WITH stored AS (
    SELECT DISTINCT ON (country_code, indicator_code, year) * FROM raw_indicators ORDER BY ingested_at DESC, id DESC
), fetched AS (
    SELECT DISTINCT ON (record.country_code, record.indicator_code, year) record.*
    FROM decode_indicator_payloads AS record
    JOIN feed_payloads USING (payload_id)
    WHERE record.indicator_code IS NOT NULL AND year IS NOT NULL
    ORDER BY fetched_at DESC, payload_id DESC, record_index DESC
)
SELECT country_code, indicator_code, year, ifnull(fetched.value, stored.value) AS value,
       stored.value AS previous_value,
       CASE WHEN stored.id IS NULL THEN 'inserted' WHEN fetched.value <> stored.value THEN 'updated'
            ELSE 'unchanged' END AS change_type
FROM stored
FULL JOIN fetched USING (country_code, indicator_code, year)
