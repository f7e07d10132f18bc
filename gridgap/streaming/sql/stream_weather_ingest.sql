-- uses: decode_weather_payloads
SELECT DISTINCT ON (record.country_code, record.city, date)
       record.* EXCLUDE (payload_id, record_index), payload_id, fetched_at
FROM decode_weather_payloads AS record
JOIN feed_payloads USING (payload_id)
WHERE record.city IS NOT NULL AND date IS NOT NULL
ORDER BY fetched_at DESC, payload_id DESC, record_index DESC
