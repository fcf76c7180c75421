-- Each site's readings summarised by date.
SELECT site_id, date, count(*) AS readings,
       avg(temperature_2m) AS temperature, max(temperature_2m) AS high, min(temperature_2m) AS low,
       CASE WHEN (high + low) / 2 < 10 THEN 0 ELSE (high + low) / 2 - 10 END AS gdd,
       avg(relative_humidity_2m) AS humidity, avg(wind_speed_10m) AS wind,
       sum(precipitation) AS rain_mm, round(rain_mm, 6) AS total_mm, sum(sunshine_duration) AS sunshine,
       sum(direct_radiation) AS direct, sum(diffuse_radiation) AS diffuse,
       sum(direct_radiation + diffuse_radiation) AS radiation,
       count(direct_radiation + diffuse_radiation) AS radiation_hours
FROM $readings
GROUP BY site_id, date
