-- Every attempt, with its body as JSON if it was answered and is valid.
SELECT *, (CASE WHEN status < 400 AND json_valid(body) THEN body END)::JSON AS document
FROM feed_payloads
