WITH fields AS (
    SELECT * FROM plantings WHERE latitude + longitude IS NOT NULL AND sown_on <= harvested_on
), gauges AS (
    SELECT planting_id, sown_on, harvested_on, sites.site_id,
           2 * 6371 * asin(least(1, sqrt(
               pow(sin(radians(fields.latitude - sites.latitude) / 2), 2)
               + cos(radians(fields.latitude)) * cos(radians(sites.latitude))
                 * pow(sin(radians(fields.longitude - sites.longitude) / 2), 2)))) AS distance_km
    FROM fields JOIN sites ON abs(fields.latitude - sites.latitude) < 1 AND sites.longitude IS NOT NULL
    WHERE distance_km <= 30
), estimates AS (
    SELECT planting_id, date, weighted_avg(total_mm, 1 / pow(greatest(distance_km, 1), 2)) AS estimate
    FROM gauges JOIN $days USING (site_id)
    WHERE total_mm IS NOT NULL AND date BETWEEN sown_on AND harvested_on
    GROUP BY planting_id, date
)
SELECT planting_id, (SELECT count(*) FROM gauges WHERE gauges.planting_id = fields.planting_id) AS nearby_sites,
       count(estimate) AS estimated_days, sum(estimate) AS precipitation_mm
FROM fields LEFT JOIN estimates USING (planting_id)
GROUP BY fields.planting_id
