-- uses: energy_access_panel
SELECT * EXCLUDE (electricity_access_pct)
FROM energy_access_panel
WHERE electricity_access_pct IS NULL
