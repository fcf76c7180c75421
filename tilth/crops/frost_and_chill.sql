SELECT site_id,
       CAST(CASE WHEN latitude >= 0 AND month(date) < 7 THEN year(date) - 1 ELSE year(date) END AS INTEGER) AS cold_year,
       count(*) AS hours, count(*) FILTER (temperature_2m BETWEEN 0 AND 7.2) AS chill_hours,
       count(DISTINCT date) FILTER (temperature_2m < 0) AS frost_days,
       min(date) FILTER (temperature_2m < 0) AS first_frost, max(date) FILTER (temperature_2m < 0) AS last_frost,
       min(temperature_2m) AS min_temperature
FROM $readings JOIN sites USING (site_id)
WHERE temperature_2m IS NOT NULL AND latitude IS NOT NULL
GROUP BY ALL
