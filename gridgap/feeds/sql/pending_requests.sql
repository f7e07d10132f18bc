-- uses: request_manifest, parsed_payloads
SELECT request.feed, request.country_code, request.city, request.indicator_code,
       count(payload_id) AS attempts, max(fetched_at) AS last_fetched_at,
       last(status ORDER BY fetched_at, payload_id) AS last_status
FROM request_manifest AS request
LEFT JOIN parsed_payloads AS attempt
    ON attempt.feed = request.feed AND attempt.country_code = request.country_code
   AND attempt.city IS NOT DISTINCT FROM request.city
   AND attempt.indicator_code IS NOT DISTINCT FROM request.indicator_code
GROUP BY ALL
HAVING count(document) = 0
