SELECT site_id, time, ingested_at,
       CASE temperature_2m_unit WHEN '°C' THEN temperature_2m WHEN '°F' THEN (temperature_2m - 32) / 1.8
       END AS temperature_c,
       precipitation * CASE precipitation_unit WHEN 'mm' THEN 1 WHEN 'inch' THEN 25.4 END AS precipitation_mm,
       wind_speed_10m * CASE wind_speed_10m_unit WHEN 'km/h' THEN 1 WHEN 'm/s' THEN 3.6 WHEN 'mph' THEN 1.609344
                                                 WHEN 'kn' THEN 1.852 END AS wind_speed_kmh,
       (temperature_2m IS NOT NULL AND temperature_c IS NULL)
           OR (precipitation IS NOT NULL AND precipitation_mm IS NULL)
           OR (wind_speed_10m IS NOT NULL AND wind_speed_kmh IS NULL) AS unknown_unit
FROM hourly_data
