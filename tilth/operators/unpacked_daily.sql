-- One row per usable response and position in its daily arrays.
WITH sections AS MATERIALIZED (
    SELECT response_id, year, site_id, fetched_at, daily_rows,
           struct_pack(
               time := CAST(document -> '/daily/time' AS VARCHAR[]),
               sunrise := CAST(document -> '/daily/sunrise' AS VARCHAR[]),
               sunset := CAST(document -> '/daily/sunset' AS VARCHAR[]),
               daylight_duration := CAST(document -> '/daily/daylight_duration' AS DOUBLE[])) AS arrays,
           struct_pack(
               time_units := document ->> '/daily_units/time',
               sunrise_unit := document ->> '/daily_units/sunrise',
               sunset_unit := document ->> '/daily_units/sunset',
               daylight_duration_unit := document ->> '/daily_units/daylight_duration') AS units
    FROM $validated
    WHERE outcome = 'usable'
)
SELECT response_id, year, CAST(unnest(range(daily_rows)) AS INTEGER) AS position, site_id,
       unnest(arrays.time) AS time,
       unnest(arrays.sunrise) AS sunrise,
       unnest(arrays.sunset) AS sunset,
       unnest(arrays.daylight_duration) AS daylight_duration,
       units.*, fetched_at AS ingested_at
FROM sections
