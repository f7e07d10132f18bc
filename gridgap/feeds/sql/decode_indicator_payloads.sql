-- uses: parsed_payloads
WITH entries AS (
    SELECT *, unnest(document -> '$[1][*]') AS entry, generate_subscripts(document -> '$[1][*]', 1) AS place
    FROM parsed_payloads
    WHERE feed = 'indicator'
)
SELECT payload_id, place::INT - 1 AS record_index, country_code, country_name, indicator_code, indicator_name,
       TRY_CAST(regexp_extract(entry ->> 'date', '^[+-]?\d+$') AS INT) AS year,
       TRY_CAST(entry ->> 'value' AS DOUBLE) AS value
FROM entries
WHERE isfinite(value)
