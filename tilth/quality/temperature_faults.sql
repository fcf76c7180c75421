WITH measured AS (
    SELECT site_id, time, temperature_2m AS value FROM $readings WHERE temperature_2m IS NOT NULL
)
SELECT here.site_id, 'spike' AS kind, here.time AS start_time, here.time AS end_time, CAST(1 AS BIGINT) AS readings,
       here.value AS temperature_2m
FROM measured here
JOIN measured earlier ON earlier.site_id = here.site_id AND earlier.time = here.time - INTERVAL 1 HOUR
JOIN measured later ON later.site_id = here.site_id AND later.time = here.time + INTERVAL 1 HOUR
WHERE least(round(here.value - earlier.value, 6), round(here.value - later.value, 6)) > 8
   OR least(round(earlier.value - here.value, 6), round(later.value - here.value, 6)) > 8
UNION ALL
SELECT site_id, 'stuck', min(time), max(time), count(*), value
FROM (SELECT *, time - to_hours(row_number() OVER (PARTITION BY site_id, value, minute(time) ORDER BY time)) AS run
      FROM measured)
GROUP BY site_id, value, run
HAVING count(*) >= 6
