WITH measured AS (
    SELECT site_id, year(date) AS year, strftime(date, '%m-%d') AS anniversary, temperature
    FROM $days
    WHERE temperature IS NOT NULL
)
SELECT site_id, count(*) AS pairs,
       count(*) FILTER (round(later.temperature - earlier.temperature, 6) > 0) AS rising,
       count(*) FILTER (round(later.temperature - earlier.temperature, 6) < 0) AS falling,
       median((later.temperature - earlier.temperature) / (later.year - earlier.year)) AS slope_per_year
FROM measured earlier JOIN measured later USING (site_id, anniversary)
WHERE earlier.year < later.year
GROUP BY site_id
