WITH requested (section, names) AS (
    VALUES ('hourly', ['time', 'temperature_2m', 'relative_humidity_2m', 'dew_point_2m', 'precipitation_probability',
                       'precipitation', 'rain', 'pressure_msl', 'surface_pressure', 'cloud_cover', 'wind_speed_10m',
                       'wind_direction_10m', 'soil_temperature_6cm', 'soil_temperature_18cm', 'soil_moisture_0_to_1cm',
                       'soil_moisture_3_to_9cm', 'is_day', 'sunshine_duration', 'direct_radiation',
                       'diffuse_radiation']),
           ('daily', ['time', 'sunrise', 'sunset', 'daylight_duration'])
), sections AS (
    SELECT site_id, fetched_at, section, names, CAST(json_extract(document, section) AS MAP(VARCHAR, JSON)) AS members
    FROM $validated JOIN requested ON json_type(document, '/' || section) = 'OBJECT'
    WHERE http_status = 200
), variables AS (
    SELECT *, unnest(list_distinct(names || map_keys(members))) AS variable FROM sections
)
SELECT section, variable,
       CASE WHEN NOT list_contains(names, variable) THEN 'unexpected'
            WHEN NOT map_contains(members, variable) THEN 'absent'
            WHEN json_array_length(members[variable]) > 0 AND list_count(CAST(members[variable] AS VARCHAR[])) = 0
            THEN 'all_null' END AS finding,
       count(*) AS responses, count(DISTINCT site_id) AS sites,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM variables
WHERE finding IS NOT NULL
GROUP BY ALL
