-- Every response with its parsed document and its outcome.
SELECT *,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN body IS NULL OR regexp_full_match(body, '\s*') OR json_type(document) = 'NULL'
                 OR (json_type(document) = 'OBJECT' AND len(json_keys(document)) = 0) THEN 'empty'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN json_type(document, '/hourly') IS DISTINCT FROM 'OBJECT'
                 OR json_type(document, '/daily') IS DISTINCT FROM 'OBJECT' THEN 'missing_section'
            WHEN json_type(document, '/hourly_units') IS DISTINCT FROM 'OBJECT'
                 OR json_type(document, '/daily_units') IS DISTINCT FROM 'OBJECT' THEN 'missing_units'
            WHEN coalesce(hourly_lengths[1], 0) = 0 THEN 'no_hours'
            WHEN list_unique(hourly_lengths) > 1 OR list_unique(daily_lengths) > 1 THEN 'unequal_lengths'
            ELSE 'usable' END AS outcome,
       string_split(json_extract_string(document, '/hourly/time/0'), '-')[1] AS year,
       CAST(hourly_lengths[1] AS BIGINT) AS hourly_rows,
       CAST(coalesce(list_max(daily_lengths), 0) AS BIGINT) AS daily_rows
FROM (SELECT *,
             list_transform(
                 ['time', 'temperature_2m', 'relative_humidity_2m', 'dew_point_2m', 'precipitation_probability',
                  'precipitation', 'rain', 'pressure_msl', 'surface_pressure', 'cloud_cover', 'wind_speed_10m',
                  'wind_direction_10m', 'soil_temperature_6cm', 'soil_temperature_18cm', 'soil_moisture_0_to_1cm',
                  'soil_moisture_3_to_9cm', 'is_day', 'sunshine_duration', 'direct_radiation', 'diffuse_radiation'],
                 lambda name: json_array_length(document, '/hourly/' || name)) AS hourly_lengths,
             list_transform(
                 ['time', 'sunrise', 'sunset', 'daylight_duration'],
                 lambda name: json_array_length(document, '/daily/' || name)) AS daily_lengths
      FROM (SELECT *, try_cast(body AS JSON) AS document FROM archive_responses))
