WITH rates AS (
    SELECT site_id, CAST(year(date) AS INTEGER) AS year, count(*) AS hours, 24 * avg(precipitation) AS mm_per_day
    FROM $readings
    WHERE month(date) BETWEEN 6 AND 11 AND precipitation IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 72
)
SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY round(mm_per_day, 9), site_id) AS INTEGER) AS place,
       site_id, site_name, district_id, hours, mm_per_day
FROM rates LEFT JOIN sites USING (site_id)
QUALIFY place <= 10
