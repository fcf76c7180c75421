SELECT site_id, min(date) AS start_date, max(date) AS end_date, count(*) AS days,
       max(temperature) AS peak_temperature, sum(temperature - 35) AS excess_degree_days
FROM (SELECT *, date - to_days(row_number() OVER (PARTITION BY site_id ORDER BY date)) AS wave
      FROM $days
      WHERE round(temperature, 6) > 35)
GROUP BY site_id, wave
HAVING count(*) >= 3
