-- The June to November totals of the rows named "source", one series per site_id.
SELECT *,
       CASE WHEN round(avg(precipitation) OVER series, 6) > 0
            THEN stddev_samp(precipitation) OVER series / avg(precipitation) OVER series
            ELSE 0 END AS rainfall_variability,
       (precipitation - min(precipitation) OVER series)
           / CASE WHEN round(max(precipitation) OVER series, 6) = round(min(precipitation) OVER series, 6)
                  THEN 1 ELSE max(precipitation) OVER series - min(precipitation) OVER series END AS drought_index
FROM (SELECT site_id, year, count(*) AS days, max(date) AS last_date, sum(GDD) AS GDD,
             sum(precipitation) AS precipitation, sum(sunshine_duration) AS sunshine_duration,
             sum(direct_radiation) AS direct_radiation, sum(diffuse_radiation) AS diffuse_radiation
      FROM $features
      WHERE month(date) BETWEEN 6 AND 11
      GROUP BY site_id, year)
WINDOW series AS (PARTITION BY site_id)
