-- The latest copy of each site and valid time.
SELECT * EXCLUDE (t) REPLACE (t AS time), count(*) OVER (PARTITION BY site_id, t) AS copies
FROM $staged
WHERE t IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_id, t ORDER BY ingested_at DESC) = 1
