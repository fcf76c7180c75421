WITH offered AS (
    SELECT *, true AS stored FROM $readings
    UNION ALL BY NAME
    SELECT * REPLACE (try_strptime(time, '%Y-%m-%dT%H:%M') AS time), false AS stored
    FROM $unpacked_hourly incoming
    WHERE strftime(try_strptime(incoming.time, '%Y-%m-%dT%H:%M'), '%Y-%m-%dT%H:%M') = incoming.time
)
SELECT site_id, time,
       temperature_2m, relative_humidity_2m, dew_point_2m, precipitation_probability, precipitation, rain,
       pressure_msl, surface_pressure, cloud_cover, wind_speed_10m, wind_direction_10m, soil_temperature_6cm,
       soil_temperature_18cm, soil_moisture_0_to_1cm, soil_moisture_3_to_9cm, is_day, sunshine_duration,
       direct_radiation, diffuse_radiation,
       ingested_at,
       CASE WHEN NOT bool_or(stored) OVER rivals THEN 'inserted'
            WHEN NOT stored THEN 'updated'
            WHEN count(*) OVER rivals > 1 THEN 'stale'
            ELSE 'untouched' END AS action
FROM offered
WINDOW rivals AS (PARTITION BY site_id, time)
QUALIFY row_number() OVER (PARTITION BY site_id, time ORDER BY ingested_at DESC, stored DESC, response_id DESC) = 1
