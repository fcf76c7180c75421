WITH readings AS $readings
SELECT site_id, time, 'humidity_range' AS rule, CAST(relative_humidity_2m AS DOUBLE) AS value
FROM readings WHERE relative_humidity_2m < 0 OR relative_humidity_2m > 100
UNION ALL
SELECT site_id, time, 'sunshine_range', sunshine_duration
FROM readings WHERE sunshine_duration < 0 OR sunshine_duration > 3600
UNION ALL
SELECT site_id, time, 'negative_precipitation', precipitation FROM readings WHERE precipitation < 0
UNION ALL
SELECT site_id, time, 'negative_direct', direct_radiation FROM readings WHERE direct_radiation < 0
UNION ALL
SELECT site_id, time, 'negative_diffuse', diffuse_radiation FROM readings WHERE diffuse_radiation < 0
UNION ALL
SELECT site_id, time, 'rain_above_precipitation', rain FROM readings WHERE rain > precipitation
UNION ALL
SELECT site_id, time, 'dew_above_temperature', dew_point_2m FROM readings WHERE dew_point_2m > temperature_2m
