-- uses: request_manifest, climate_coverage_gaps
SELECT request_manifest.* REPLACE (
           regexp_replace(url, 'start_date=[^&]*&end_date=[^&]*',
                          'start_date=' || gap_start || '&end_date=' || gap_end) AS url
       )
FROM request_manifest
JOIN climate_coverage_gaps USING (country_code, city)
