SELECT site_id, time,
       temperature_2m, relative_humidity_2m, dew_point_2m, precipitation_probability, precipitation, rain,
       pressure_msl, surface_pressure, cloud_cover, wind_speed_10m, wind_direction_10m, soil_temperature_6cm,
       soil_temperature_18cm, soil_moisture_0_to_1cm, soil_moisture_3_to_9cm, is_day, sunshine_duration,
       direct_radiation, diffuse_radiation,
       ingested_at, copies
FROM $readings
