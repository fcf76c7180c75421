WITH features AS (
    SELECT site_id, date,
           unnest(['temperature_2m', 'relative_humidity_2m', 'wind_speed_10m', 'precipitation', 'sunshine_duration',
                   'direct_radiation']) AS variable,
           unnest([temperature, humidity, wind, rain_mm, sunshine, direct]) AS value
    FROM $days
)
SELECT site_id, a.variable AS variable_a, b.variable AS variable_b, count(a.value + b.value) AS days,
       CASE WHEN days >= 3 AND count(DISTINCT round(a.value, 6)) FILTER (b.value IS NOT NULL) > 1
                           AND count(DISTINCT round(b.value, 6)) FILTER (a.value IS NOT NULL) > 1
            THEN corr(a.value, b.value) END AS correlation
FROM features a JOIN features b USING (site_id, date)
WHERE a.variable < b.variable
GROUP BY site_id, a.variable, b.variable
