-- One row per usable response and position in its hourly arrays.
WITH sections AS MATERIALIZED (
    SELECT response_id, year, site_id, fetched_at, hourly_rows,
           struct_pack(
               time := CAST(document -> '/hourly/time' AS VARCHAR[]),
               temperature_2m := CAST(document -> '/hourly/temperature_2m' AS DOUBLE[]),
               relative_humidity_2m := CAST(document -> '/hourly/relative_humidity_2m' AS BIGINT[]),
               dew_point_2m := CAST(document -> '/hourly/dew_point_2m' AS DOUBLE[]),
               precipitation_probability := CAST(document -> '/hourly/precipitation_probability' AS DOUBLE[]),
               precipitation := CAST(document -> '/hourly/precipitation' AS DOUBLE[]),
               rain := CAST(document -> '/hourly/rain' AS DOUBLE[]),
               pressure_msl := CAST(document -> '/hourly/pressure_msl' AS DOUBLE[]),
               surface_pressure := CAST(document -> '/hourly/surface_pressure' AS DOUBLE[]),
               cloud_cover := CAST(document -> '/hourly/cloud_cover' AS BIGINT[]),
               wind_speed_10m := CAST(document -> '/hourly/wind_speed_10m' AS DOUBLE[]),
               wind_direction_10m := CAST(document -> '/hourly/wind_direction_10m' AS BIGINT[]),
               soil_temperature_6cm := CAST(document -> '/hourly/soil_temperature_6cm' AS DOUBLE[]),
               soil_temperature_18cm := CAST(document -> '/hourly/soil_temperature_18cm' AS DOUBLE[]),
               soil_moisture_0_to_1cm := CAST(document -> '/hourly/soil_moisture_0_to_1cm' AS DOUBLE[]),
               soil_moisture_3_to_9cm := CAST(document -> '/hourly/soil_moisture_3_to_9cm' AS DOUBLE[]),
               is_day := CAST(document -> '/hourly/is_day' AS BIGINT[]),
               sunshine_duration := CAST(document -> '/hourly/sunshine_duration' AS DOUBLE[]),
               direct_radiation := CAST(document -> '/hourly/direct_radiation' AS DOUBLE[]),
               diffuse_radiation := CAST(document -> '/hourly/diffuse_radiation' AS DOUBLE[])) AS arrays,
           struct_pack(
               time_units := document ->> '/hourly_units/time',
               temperature_2m_unit := document ->> '/hourly_units/temperature_2m',
               relative_humidity_2m_unit := document ->> '/hourly_units/relative_humidity_2m',
               dew_point_2m_unit := document ->> '/hourly_units/dew_point_2m',
               precipitation_probability_unit := document ->> '/hourly_units/precipitation_probability',
               precipitation_unit := document ->> '/hourly_units/precipitation',
               rain_unit := document ->> '/hourly_units/rain',
               pressure_msl_unit := document ->> '/hourly_units/pressure_msl',
               surface_pressure_unit := document ->> '/hourly_units/surface_pressure',
               cloud_cover_unit := document ->> '/hourly_units/cloud_cover',
               wind_speed_10m_unit := document ->> '/hourly_units/wind_speed_10m',
               wind_direction_10m_unit := document ->> '/hourly_units/wind_direction_10m',
               soil_temperature_6cm_unit := document ->> '/hourly_units/soil_temperature_6cm',
               soil_temperature_18cm_unit := document ->> '/hourly_units/soil_temperature_18cm',
               soil_moisture_0_to_1cm_unit := document ->> '/hourly_units/soil_moisture_0_to_1cm',
               soil_moisture_3_to_9cm_unit := document ->> '/hourly_units/soil_moisture_3_to_9cm',
               is_day_unit := document ->> '/hourly_units/is_day',
               sunshine_duration_unit := document ->> '/hourly_units/sunshine_duration',
               direct_radiation_unit := document ->> '/hourly_units/direct_radiation',
               diffuse_radiation_unit := document ->> '/hourly_units/diffuse_radiation') AS units
    FROM $validated
    WHERE outcome = 'usable'
)
SELECT response_id, year, CAST(unnest(range(hourly_rows)) AS INTEGER) AS position, site_id,
       unnest(arrays.time) AS time,
       unnest(arrays.temperature_2m) AS temperature_2m,
       unnest(arrays.relative_humidity_2m) AS relative_humidity_2m,
       unnest(arrays.dew_point_2m) AS dew_point_2m,
       unnest(arrays.precipitation_probability) AS precipitation_probability,
       unnest(arrays.precipitation) AS precipitation,
       unnest(arrays.rain) AS rain,
       unnest(arrays.pressure_msl) AS pressure_msl,
       unnest(arrays.surface_pressure) AS surface_pressure,
       unnest(arrays.cloud_cover) AS cloud_cover,
       unnest(arrays.wind_speed_10m) AS wind_speed_10m,
       unnest(arrays.wind_direction_10m) AS wind_direction_10m,
       unnest(arrays.soil_temperature_6cm) AS soil_temperature_6cm,
       unnest(arrays.soil_temperature_18cm) AS soil_temperature_18cm,
       unnest(arrays.soil_moisture_0_to_1cm) AS soil_moisture_0_to_1cm,
       unnest(arrays.soil_moisture_3_to_9cm) AS soil_moisture_3_to_9cm,
       unnest(arrays.is_day) AS is_day,
       unnest(arrays.sunshine_duration) AS sunshine_duration,
       unnest(arrays.direct_radiation) AS direct_radiation,
       unnest(arrays.diffuse_radiation) AS diffuse_radiation,
       units.*, fetched_at AS ingested_at
FROM sections
