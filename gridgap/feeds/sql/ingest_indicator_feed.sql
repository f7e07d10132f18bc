-- uses: decode_indicator_payloads
SELECT DISTINCT ON (record.country_code, record.indicator_code, year)
       record.* EXCLUDE (payload_id, record_index)
FROM decode_indicator_payloads AS record
ANTI JOIN raw_indicators USING (country_code, indicator_code, year)
JOIN feed_payloads USING (payload_id)
WHERE record.indicator_code IS NOT NULL AND year IS NOT NULL
ORDER BY fetched_at, payload_id, record_index
