WITH wet AS (
    SELECT site_id, time, precipitation, temperature_2m, lag(time) OVER (PARTITION BY site_id ORDER BY time) AS previous
    FROM $usual_readings
    WHERE relative_humidity_2m >= 90 OR precipitation > 0
), numbered AS (
    SELECT *, count(*) FILTER (time > previous + INTERVAL 1 HOUR) OVER (PARTITION BY site_id ORDER BY time) AS period
    FROM wet
)
SELECT site_id, min(time) AS start_time, max(time) AS end_time, count(*) AS hours, sum(precipitation) AS rain_mm,
       sum(CASE WHEN temperature_2m < 0 THEN 0 ELSE temperature_2m END) AS degree_hours,
       round(degree_hours, 6) >= 140 AS infection_risk
FROM numbered
GROUP BY site_id, period
HAVING count(*) >= 6
