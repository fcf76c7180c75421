-- Hourly staging with numbers parsed, and t and date null where the time is invalid.
SELECT * REPLACE (
           try_cast(trim(precipitation_probability) AS DOUBLE) AS precipitation_probability,
           try_cast(trim(soil_temperature_6cm) AS DOUBLE) AS soil_temperature_6cm,
           try_cast(trim(soil_temperature_18cm) AS DOUBLE) AS soil_temperature_18cm,
           try_cast(trim(soil_moisture_0_to_1cm) AS DOUBLE) AS soil_moisture_0_to_1cm,
           try_cast(trim(soil_moisture_3_to_9cm) AS DOUBLE) AS soil_moisture_3_to_9cm),
       CASE WHEN strftime(try_strptime(time, '%Y-%m-%dT%H:%M'), '%Y-%m-%dT%H:%M') = time
            THEN try_strptime(time, '%Y-%m-%dT%H:%M') END AS t,
       CAST(t AS DATE) AS date
FROM hourly_data
