-- uses: parsed_payloads
WITH entries AS (
    SELECT payload_id, generate_subscripts(document -> '$.daily.time[*]', 1)::INT - 1 AS record_index,
           country_code, country_name, city,
           unnest(document ->> '$.daily.time[*]') AS day,
           TRY_CAST(unnest(document ->> '$.daily.shortwave_radiation_sum[*]') AS DOUBLE) AS sun,
           TRY_CAST(unnest(document ->> '$.daily.temperature_2m_max[*]') AS DOUBLE) AS heat,
           TRY_CAST(unnest(document ->> '$.daily.precipitation_sum[*]') AS DOUBLE) AS rain,
           TRY_CAST(unnest(document ->> '$.daily.wind_speed_10m_max[*]') AS DOUBLE) AS wind
    FROM parsed_payloads
    WHERE feed = 'weather'
)
SELECT payload_id, record_index, country_code, country_name, city,
       TRY_CAST(regexp_extract(day, '^\d{4}-\d{2}-\d{2}$') AS DATE) AS date,
       CASE WHEN isfinite(sun) THEN sun END AS solar_irradiance_wm2,
       CASE WHEN isfinite(heat) THEN heat END AS max_temp_c,
       CASE WHEN isfinite(rain) THEN rain END AS precipitation_mm,
       CASE WHEN isfinite(wind) THEN wind END AS wind_speed_ms
FROM entries
WHERE record_index IS NOT NULL
