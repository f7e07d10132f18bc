-- uses: request_manifest
-- What a first and a second attempt at each request would meet.
WITH calls AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY recorded_at, recording_id) AS turn FROM feed_recordings
), met AS (
    SELECT DISTINCT ON (feed, country_code, city, indicator_code, attempt) request.*, status, body, error,
           CASE WHEN turn IS NULL THEN 'no recording of this address'
                WHEN elapsed_ms > CASE feed WHEN 'indicator' THEN 15000 WHEN 'weather' THEN 30000 ELSE 20000 END
                THEN 'timed out' END AS failure
    FROM (FROM request_manifest, unnest([1, 2]) AS attempts(attempt)) AS request
    LEFT JOIN calls ON calls.url = request.url AND turn <= attempt
    ORDER BY turn DESC
)
SELECT feed, country_code, country_name, city, indicator_code, attempt,
       if(failure IS NULL, status, NULL) AS status, if(failure IS NULL, body, NULL) AS body,
       ifnull(failure, error) AS error
FROM met
