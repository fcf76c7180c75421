WITH texts AS (
    SELECT CAST(COLUMNS(* EXCLUDE (site_id, time, ingested_at, t)) AS VARCHAR), CAST(year(t) AS INTEGER) AS year
    FROM hourly_data LEFT JOIN (SELECT DISTINCT time, t FROM $staged) USING (time)
), cells AS (
    SELECT year, variable, unit, cell, try_cast(trim(cell) AS DOUBLE) AS value
    FROM texts UNPIVOT INCLUDE NULLS ((cell, unit) FOR variable IN (
        (temperature_2m, temperature_2m_unit) AS 'temperature_2m',
        (relative_humidity_2m, relative_humidity_2m_unit) AS 'relative_humidity_2m',
        (dew_point_2m, dew_point_2m_unit) AS 'dew_point_2m',
        (precipitation_probability, precipitation_probability_unit) AS 'precipitation_probability',
        (precipitation, precipitation_unit) AS 'precipitation',
        (rain, rain_unit) AS 'rain',
        (pressure_msl, pressure_msl_unit) AS 'pressure_msl',
        (surface_pressure, surface_pressure_unit) AS 'surface_pressure',
        (cloud_cover, cloud_cover_unit) AS 'cloud_cover',
        (wind_speed_10m, wind_speed_10m_unit) AS 'wind_speed_10m',
        (wind_direction_10m, wind_direction_10m_unit) AS 'wind_direction_10m',
        (soil_temperature_6cm, soil_temperature_6cm_unit) AS 'soil_temperature_6cm',
        (soil_temperature_18cm, soil_temperature_18cm_unit) AS 'soil_temperature_18cm',
        (soil_moisture_0_to_1cm, soil_moisture_0_to_1cm_unit) AS 'soil_moisture_0_to_1cm',
        (soil_moisture_3_to_9cm, soil_moisture_3_to_9cm_unit) AS 'soil_moisture_3_to_9cm',
        (is_day, is_day_unit) AS 'is_day',
        (sunshine_duration, sunshine_duration_unit) AS 'sunshine_duration',
        (direct_radiation, direct_radiation_unit) AS 'direct_radiation',
        (diffuse_radiation, diffuse_radiation_unit) AS 'diffuse_radiation'))
)
SELECT variable, year, unit, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(cell) - count(value) AS unreadable_count,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM cells
GROUP BY ALL
