-- The latest daily row of each site and date, with sunrise and sunset null where invalid.
SELECT site_id, date, daylight_duration,
       CASE WHEN strftime(try_strptime(sunrise, '%Y-%m-%dT%H:%M'), '%Y-%m-%dT%H:%M') = sunrise
            THEN try_strptime(sunrise, '%Y-%m-%dT%H:%M') END AS sunrise,
       CASE WHEN strftime(try_strptime(sunset, '%Y-%m-%dT%H:%M'), '%Y-%m-%dT%H:%M') = sunset
            THEN try_strptime(sunset, '%Y-%m-%dT%H:%M') END AS sunset
FROM $staged_days
QUALIFY row_number() OVER (PARTITION BY site_id, date ORDER BY ingested_at DESC) = 1
