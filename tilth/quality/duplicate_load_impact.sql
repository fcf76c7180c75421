WITH repeated AS (
    SELECT site_id, CAST(year(date) AS INTEGER) AS year, count(*) AS staged_rows,
           sum(precipitation) / 10 AS staged_precipitation, sum(direct_radiation) * 0.0864 AS staged_direct_radiation
    FROM $staged
    WHERE month(date) BETWEEN 6 AND 11
    GROUP BY ALL
), clean AS (
    SELECT site_id, year(date) AS year, count(*) AS readings,
           sum(precipitation) / 10 AS clean_precipitation, sum(direct_radiation) * 0.0864 AS clean_direct_radiation
    FROM $readings
    WHERE month(date) BETWEEN 6 AND 11
    GROUP BY ALL
)
SELECT site_id, year, staged_rows, readings, staged_precipitation, clean_precipitation,
       staged_direct_radiation, clean_direct_radiation,
       CASE WHEN round(clean_precipitation, 6) > 0 THEN staged_precipitation / clean_precipitation END AS inflation
FROM repeated JOIN clean USING (site_id, year)
