WITH geometry AS (
    SELECT site_id, tilt, direct_radiation, diffuse_radiation,
           radians(23.45 * sin(radians(360 * (284 + dayofyear(time)) / 365))) AS d,
           radians(15 * (hour(time) + minute(time) / 60 - utc_offset_seconds / 3600 - 12) + longitude) AS h,
           radians(latitude) AS l, radians(CASE WHEN latitude < 0 THEN latitude + tilt ELSE latitude - tilt END) AS p
    FROM $readings JOIN (SELECT *, unnest([0, 10, 20, 30, 40, 50, 60]) AS tilt FROM sites) USING (site_id)
    WHERE direct_radiation + diffuse_radiation + latitude + longitude IS NOT NULL
), caught AS (
    SELECT site_id, tilt,
           sum(direct_radiation * greatest(sin(p) * sin(d) + cos(p) * cos(d) * cos(h), 0)
                   / greatest(sin(l) * sin(d) + cos(l) * cos(d) * cos(h), 0.1)
               + diffuse_radiation * (1 + cos(radians(tilt))) / 2) / 1000 AS irradiation_kwh
    FROM geometry
    GROUP BY site_id, tilt
)
SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY round(irradiation_kwh, 6) DESC, tilt) = 1 AS best
FROM caught
