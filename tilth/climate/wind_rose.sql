SELECT site_id,
       CASE WHEN wind_speed_10m < 2 THEN -1
            ELSE CAST(floor((wind_direction_10m + 11.25) / 22.5) AS INTEGER) % 16 END AS sector,
       count(*) AS hours, count(*) / sum(count(*)) OVER (PARTITION BY site_id) AS share,
       avg(wind_speed_10m) AS mean_speed, max(wind_speed_10m) AS max_speed
FROM $readings
WHERE wind_speed_10m_unit = 'km/h' AND wind_speed_10m >= 0 AND wind_direction_10m BETWEEN 0 AND 360
GROUP BY site_id, sector
