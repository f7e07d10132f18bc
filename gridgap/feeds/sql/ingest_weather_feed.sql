-- uses: decode_weather_payloads
SELECT DISTINCT ON (record.country_code, record.city, date) record.* EXCLUDE (payload_id, record_index)
FROM decode_weather_payloads AS record
ANTI JOIN raw_climate USING (country_code, city, date)
JOIN feed_payloads USING (payload_id)
WHERE record.city IS NOT NULL AND date IS NOT NULL
ORDER BY fetched_at, payload_id, record_index
