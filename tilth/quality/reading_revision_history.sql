WITH copies AS (
    SELECT DISTINCT site_id, t AS time, ingested_at,
           struct_pack(temperature_2m, precipitation, sunshine_duration, direct_radiation, diffuse_radiation) AS tracked
    FROM $staged
    WHERE t IS NOT NULL
), changes AS (
    SELECT *, tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY site_id, time ORDER BY ingested_at) AS changed
    FROM copies
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY site_id, time ORDER BY ingested_at) AS number FROM changes
)
SELECT site_id, time, CAST(number AS INTEGER) AS version, unnest(tracked), count(*) AS loads,
       min(ingested_at) AS valid_from,
       lead(min(ingested_at)) OVER (PARTITION BY site_id, time ORDER BY number) AS valid_to
FROM numbered
GROUP BY site_id, time, number, tracked
