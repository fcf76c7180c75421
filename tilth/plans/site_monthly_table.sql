WITH source AS $readings
SELECT site_id, year, month, sum(GDD) AS GDD, sum(precipitation) AS precipitation,
       sum(sunshine_duration) AS sunshine_duration, sum(direct_radiation) AS direct_radiation,
       sum(row_count) / (24 * day(last_day(min(date)))) AS coverage
FROM $features
GROUP BY site_id, year, month
