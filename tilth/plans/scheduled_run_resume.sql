SELECT site_id, year, count(*) AS responses, CAST(sum(hourly_rows) AS BIGINT) AS hourly_rows,
       CAST(sum(daily_rows) AS BIGINT) AS daily_rows,
       sum(list_sum(CAST(document -> '/hourly/precipitation' AS DOUBLE[]))) AS precipitation_mm
FROM $validated
WHERE outcome = 'usable'
GROUP BY site_id, year
