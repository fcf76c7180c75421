SELECT site_id, date, count(*) FILTER (daytime) AS day_hours, count(*) FILTER (NOT daytime) AS night_hours,
       avg(temperature_2m) FILTER (daytime) AS day_temperature,
       avg(temperature_2m) FILTER (NOT daytime) AS night_temperature,
       count(*) FILTER ((daytime AND is_day = 0) OR (NOT daytime AND is_day = 1)) AS flag_mismatches
FROM (SELECT *, sunrise <= time AND time < sunset AS daytime
      FROM $readings JOIN $sun_times USING (site_id, date)
      WHERE sunrise IS NOT NULL AND sunset IS NOT NULL)
GROUP BY site_id, date
