WITH converted AS MATERIALIZED (
    SELECT usual.*, (stated.temperature_2m IS NOT NULL)::INT + (stated.precipitation IS NOT NULL)::INT
               + (usual.sunshine_duration IS NOT NULL)::INT + (usual.direct_radiation IS NOT NULL)::INT
               + (usual.diffuse_radiation IS NOT NULL)::INT AS stated_values
    FROM $usual_readings usual JOIN $readings stated USING (site_id, time)
), checked AS MATERIALIZED (
    SELECT now.site_id, now.time, now.date, now.stated_values,
           round(now.temperature_2m - earlier.temperature_2m, 6) AS up,
           round(now.temperature_2m - later.temperature_2m, 6) AS down,
           CASE WHEN up > 8 AND down > 8 OR up < -8 AND down < -8 THEN NULL ELSE now.temperature_2m END AS celsius,
           CASE WHEN now.precipitation >= 0 THEN now.precipitation END AS mm,
           CASE WHEN now.sunshine_duration BETWEEN 0 AND 3600 THEN now.sunshine_duration END AS sunshine,
           CASE WHEN now.direct_radiation >= 0 THEN now.direct_radiation END AS direct,
           CASE WHEN now.diffuse_radiation >= 0 THEN now.diffuse_radiation END AS diffuse
    FROM converted now
    LEFT JOIN converted earlier ON earlier.site_id = now.site_id AND earlier.time = now.time - INTERVAL 1 HOUR
    LEFT JOIN converted later ON later.site_id = now.site_id AND later.time = now.time + INTERVAL 1 HOUR
), anchors AS (
    SELECT site_id, time, celsius, lead(time) OVER in_order AS next_time, lead(celsius) OVER in_order AS next_celsius
    FROM checked
    WHERE celsius IS NOT NULL
    WINDOW in_order AS (PARTITION BY site_id ORDER BY time)
), filled AS (
    SELECT site_id, date_trunc('hour', time) + to_hours(step) AS moment, moment::DATE AS date,
           anchors.celsius + (next_celsius - anchors.celsius) * epoch(moment - time) / epoch(next_time - time) AS celsius
    FROM anchors, range(1, 8) AS steps (step)
    WHERE moment < next_time AND next_time <= time + INTERVAL 7 HOUR
)
SELECT site_id, date,
       (sum(stated_values) + count(moment) - count(celsius) - count(mm) - count(sunshine) - count(direct)
            - count(diffuse))::BIGINT AS rejected_values,
       count(moment) AS filled_hours,
       CASE WHEN max(celsius) + min(celsius) < 20 THEN 0 ELSE (max(celsius) + min(celsius)) / 2 - 10 END AS GDD,
       sum(mm) / 10 AS precipitation, sum(sunshine) AS sunshine_duration,
       sum(direct) * 0.0864 AS direct_radiation, sum(diffuse) * 0.0864 AS diffuse_radiation
FROM (FROM checked UNION ALL BY NAME FROM filled)
GROUP BY site_id, date
