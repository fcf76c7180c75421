WITH complete AS (
    SELECT site_id, CAST(month(date) AS INTEGER) AS month, CAST(year(date) AS INTEGER) AS year, date,
           round(radiation, 6) AS energy
    FROM $days
    WHERE radiation_hours = 24
), gaps AS (
    SELECT site_id, month, own.year, own.date, own.energy,
           abs(avg(CAST(other.energy <= own.energy AS INTEGER)) FILTER (other.year = own.year)
               - avg(CAST(other.energy <= own.energy AS INTEGER))) AS gap
    FROM complete own JOIN complete other USING (site_id, month)
    GROUP BY ALL
)
SELECT site_id, month, count(*) OVER (PARTITION BY site_id, month) AS candidates, year,
       avg(gap) AS distance, avg(energy) AS mean_energy
FROM gaps
GROUP BY site_id, month, year
HAVING count(*) >= 3
QUALIFY row_number() OVER (PARTITION BY site_id, month ORDER BY round(avg(gap), 9), year) = 1
