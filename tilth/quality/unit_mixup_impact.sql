WITH converted AS (
    SELECT *,
           CASE temperature_2m_unit WHEN '°C' THEN temperature_2m WHEN '°F' THEN (temperature_2m - 32) / 1.8 END AS c,
           CASE precipitation_unit WHEN 'mm' THEN precipitation WHEN 'inch' THEN precipitation * 25.4 END AS mm
    FROM $readings
), days AS (
    SELECT site_id, date, count(*) AS readings,
           count(*) FILTER (c IS DISTINCT FROM temperature_2m OR mm IS DISTINCT FROM precipitation) AS affected,
           (max(temperature_2m) + min(temperature_2m)) / 2 - 10 AS stated, (max(c) + min(c)) / 2 - 10 AS usual,
           sum(precipitation) AS stated_rain, sum(mm) AS usual_rain
    FROM converted
    GROUP BY site_id, date
)
SELECT site_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(sum(readings) AS BIGINT) AS readings, CAST(sum(affected) AS BIGINT) AS affected_readings,
       sum(CASE WHEN stated < 0 THEN 0 ELSE stated END) AS stated_gdd,
       sum(CASE WHEN usual < 0 THEN 0 ELSE usual END) AS converted_gdd,
       sum(stated_rain) / 10 AS stated_precipitation, sum(usual_rain) / 10 AS converted_precipitation
FROM days
GROUP BY site_id, year(date), month(date)
HAVING sum(affected) > 0
