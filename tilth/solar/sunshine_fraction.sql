SELECT site_id, date, sum(sunshine_duration) AS sunshine_duration, daylight_duration,
       CASE WHEN daylight_duration > 0 THEN sum(sunshine_duration) / daylight_duration END AS sunshine_fraction,
       sum(direct_radiation + diffuse_radiation) * 0.0036 AS solar_mj,
       CASE WHEN sum(direct_radiation + diffuse_radiation) > 0
            THEN sum(diffuse_radiation) FILTER (direct_radiation IS NOT NULL)
                 / sum(direct_radiation + diffuse_radiation) END AS diffuse_fraction
FROM $readings LEFT JOIN $sun_times USING (site_id, date)
GROUP BY site_id, date, daylight_duration
