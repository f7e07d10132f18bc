SELECT year(date)::INT AS year, count(*) AS row_count, count(DISTINCT (country_code, city)) AS site_count,
       count(DISTINCT date_trunc('month', ingested_at)) AS load_count, min(date) AS first_date, max(date) AS last_date,
       max(id) AS max_id, max(ingested_at) AS last_ingested_at, ceil(row_count / 1e6)::BIGINT AS file_count
FROM raw_climate
GROUP BY 1
