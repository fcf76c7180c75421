-- Each site's daily radiation, and mean temperature in °C, with every missing hour taken from the site's
-- other days of that calendar month; and its rain in mm as measured.
WITH hours AS MATERIALIZED (
    SELECT site_id, date, hour(time) AS hour, avg(direct_radiation + diffuse_radiation) AS radiation,
           avg(temperature_2m) AS temperature, sum(precipitation) AS rain_mm
    FROM $usual_readings
    GROUP BY ALL
), filled AS (
    SELECT site_id, date, rain_mm, radiation AS measured_radiation, temperature AS measured_temperature,
           coalesce(radiation, avg(radiation) OVER alike) AS filled_radiation,
           coalesce(temperature, avg(temperature) OVER alike) AS filled_temperature
    FROM (SELECT *, unnest(range(24)) AS hour FROM (SELECT DISTINCT site_id, date FROM hours))
    LEFT JOIN hours USING (site_id, date, hour)
    WINDOW alike AS (PARTITION BY site_id, month(date), hour)
)
SELECT site_id, date, sum(rain_mm) AS rain_mm, count(measured_radiation) AS radiation_hours,
       CASE WHEN radiation_hours > 0 AND count(filled_radiation) = 24 THEN sum(filled_radiation) END AS radiation,
       CASE WHEN count(measured_temperature) > 0 AND count(filled_temperature) = 24
            THEN avg(filled_temperature) END AS temperature
FROM filled
GROUP BY site_id, date
