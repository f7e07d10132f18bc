-- uses: parsed_payloads
SELECT feed, date_trunc('hour', fetched_at) AS hour_start, count(*) AS attempts,
       count(*) FILTER (status IS NULL) AS no_answer,
       count(*) FILTER (status >= 400) AS error_status,
       count(*) FILTER (status < 400 AND document IS NULL) AS malformed,
       (no_answer + error_status + malformed) / attempts AS failure_rate
FROM parsed_payloads
GROUP BY feed, hour_start
