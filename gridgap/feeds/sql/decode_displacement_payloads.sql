-- uses: parsed_payloads
WITH chosen AS (
    SELECT *, list_filter([document -> '$.items[*]', document -> '$.data[*]', document -> '$.results[*]',
                           document -> '$.population[*]'], lambda candidate: len(candidate) > 0)[1] AS records
    FROM parsed_payloads
    WHERE feed = 'displacement'
), entries AS (
    SELECT *, unnest(records) AS entry, generate_subscripts(records, 1) AS place FROM chosen
), counted AS (
    SELECT *, list_transform(['refugees', 'asylum_seekers', 'idps', 'stateless'], lambda field: CASE
                  WHEN ifnull(entry ->> field, '') = '' THEN 0
                  WHEN json_type(entry, field) = 'DOUBLE' THEN trunc((entry ->> field)::DOUBLE)::BIGINT
                  ELSE TRY_CAST(regexp_extract(entry ->> field, '^[+-]?\d+$') AS BIGINT)
              END) AS counts
    FROM entries
)
SELECT payload_id, place::INT - 1 AS record_index, country_code, country_name,
       TRY_CAST(regexp_extract(entry ->> 'year', '^[+-]?\d+$') AS INT) AS year,
       ifnull(counts[1], 0) AS refugees, ifnull(counts[2], 0) AS asylum_seekers,
       ifnull(counts[3], 0) AS idps, ifnull(counts[4], 0) AS stateless,
       ifnull(list_sum(counts), 0)::BIGINT AS total_displaced,
       list_count(counts) < 4 AS has_unreadable_count
FROM counted
