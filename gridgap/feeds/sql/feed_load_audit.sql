-- uses: parsed_payloads, decode_indicator_payloads, decode_weather_payloads, decode_displacement_payloads
WITH records AS (
    SELECT payload_id, year IS NULL AS is_flawed FROM decode_indicator_payloads
    UNION ALL SELECT payload_id, date IS NULL FROM decode_weather_payloads
    UNION ALL SELECT payload_id, year IS NULL OR has_unreadable_count FROM decode_displacement_payloads
), counts AS (
    SELECT payload_id, count(*) AS found, count(*) FILTER (is_flawed) AS flawed FROM records GROUP BY ALL
)
SELECT payload_id, feed, country_code, city, indicator_code,
       CASE WHEN status IS NULL OR status >= 400 THEN 'failed' WHEN document IS NULL THEN 'malformed'
            WHEN found IS NULL THEN 'empty' ELSE 'loaded' END AS outcome,
       ifnull(found, 0) AS row_count, ifnull(flawed, 0) AS flawed_rows,
       (sum(row_count) OVER (PARTITION BY feed))::BIGINT AS feed_row_count
FROM parsed_payloads
LEFT JOIN counts USING (payload_id)
