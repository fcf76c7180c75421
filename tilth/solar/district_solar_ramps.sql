WITH lit AS (
    SELECT site_id, district_id, time - to_seconds(utc_offset_seconds) AS utc_time,
           direct_radiation + diffuse_radiation AS radiation
    FROM $readings JOIN sites USING (site_id)
    WHERE district_id IS NOT NULL AND radiation IS NOT NULL
)
SELECT lit.district_id, lit.utc_time, count(*) AS sites, avg(lit.radiation) AS mean_radiation,
       count(earlier.radiation) AS ramp_sites, avg(lit.radiation - earlier.radiation) AS mean_ramp,
       max(abs(lit.radiation - earlier.radiation)) AS max_site_ramp
FROM lit LEFT JOIN lit earlier ON earlier.site_id = lit.site_id AND earlier.utc_time = lit.utc_time - INTERVAL 1 HOUR
GROUP BY ALL
