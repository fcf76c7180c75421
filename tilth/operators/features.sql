-- The daily features of the rows named "source", one series per site_id.
SELECT *,
       CASE WHEN (max_temperature + min_temperature) / 2 < 10 THEN 0
            ELSE (max_temperature + min_temperature) / 2 - 10 END AS GDD,
       CASE WHEN round(temperature_2m, 6) > 35 THEN 1 ELSE 0 END AS heat_stress,
       (soil_temperature_6cm - min(soil_temperature_6cm) OVER series)
           / CASE WHEN round(max(soil_temperature_6cm) OVER series, 6) = round(min(soil_temperature_6cm) OVER series, 6)
                  THEN 1 ELSE max(soil_temperature_6cm) OVER series - min(soil_temperature_6cm) OVER series
             END AS soil_moisture_index,
       (precipitation - min(precipitation) OVER series)
           / CASE WHEN round(max(precipitation) OVER series, 6) = round(min(precipitation) OVER series, 6)
                  THEN 1 ELSE max(precipitation) OVER series - min(precipitation) OVER series END AS drought_index,
       direct_radiation + diffuse_radiation AS total_solar_radiation,
       CASE WHEN round(sunshine_duration, 6) > 0 THEN total_solar_radiation / sunshine_duration
            ELSE 0 END AS radiation_efficiency,
       CAST(month(date) AS VARCHAR) AS month,
       strftime(date, '%Y') AS year
FROM (SELECT site_id, date, count(*) AS row_count, avg(temperature_2m) AS temperature_2m,
             max(temperature_2m) AS max_temperature, min(temperature_2m) AS min_temperature,
             avg(relative_humidity_2m) AS relative_humidity_2m, sum(precipitation) / 10 AS precipitation,
             sum(sunshine_duration) AS sunshine_duration, sum(direct_radiation) * 0.0864 AS direct_radiation,
             sum(diffuse_radiation) * 0.0864 AS diffuse_radiation,
             avg(soil_temperature_6cm) AS soil_temperature_6cm, avg(wind_speed_10m) AS wind_speed_10m
      FROM source
      GROUP BY site_id, date)
WINDOW series AS (PARTITION BY site_id)
