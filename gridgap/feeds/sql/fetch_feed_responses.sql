-- uses: recorded_attempts
SELECT feed, country_code, country_name, city, indicator_code,
       CASE indicator_code WHEN 'EG.ELC.ACCS.ZS' THEN 'People with electric power, percent'
                           WHEN 'SI.POV.DDAY' THEN 'People under the poverty line, percent'
                           WHEN 'SP.POP.TOTL' THEN 'Residents'
                           WHEN 'NY.GDP.PCAP.CD' THEN 'Output per resident, dollars' END AS indicator_name,
       status, body, error
FROM recorded_attempts
WHERE attempt = 1
