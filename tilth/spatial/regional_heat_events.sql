WITH RECURSIVE hot AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY date, site_id) AS id, site_id, date, temperature
    FROM $days
    WHERE round(temperature, 6) > 35
), links AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM hot a JOIN hot b ON a.site_id = b.site_id AND abs(a.date - b.date) = 1
    UNION ALL
    SELECT a.id, b.id
    FROM hot a
    JOIN $site_distances near ON near.site_id = a.site_id AND distance_km <= 50
    JOIN hot b ON b.site_id = neighbour_id AND b.date = a.date
), reached (origin, id) AS (
    SELECT id, id FROM hot WHERE id NOT IN (SELECT id FROM links WHERE other < id)
    UNION
    SELECT origin, other FROM reached JOIN links USING (id)
)
SELECT min(date) AS start_date, arg_min(site_id, id) AS first_site_id, max(date) AS end_date,
       count(DISTINCT site_id) AS sites, count(*) AS site_days, max(temperature) AS peak_temperature
FROM hot JOIN (SELECT id, min(origin) AS event FROM reached GROUP BY id) USING (id)
GROUP BY event
