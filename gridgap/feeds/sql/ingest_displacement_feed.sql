-- uses: decode_displacement_payloads
SELECT DISTINCT ON (record.country_code, year)
       record.* EXCLUDE (payload_id, record_index, has_unreadable_count)
FROM decode_displacement_payloads AS record
ANTI JOIN raw_displacement USING (country_code, year)
JOIN feed_payloads USING (payload_id)
WHERE year IS NOT NULL
ORDER BY fetched_at, payload_id, record_index
