WITH measured AS (SELECT site_id, date, temperature FROM $days WHERE temperature IS NOT NULL)
SELECT own.site_id, own.date, own.temperature, count(*) AS neighbours, median(other.temperature) AS neighbour_median,
       round(abs(own.temperature - neighbour_median), 6) > 3 AS suspect
FROM measured own
JOIN $site_distances near ON near.site_id = own.site_id AND distance_km <= 50
JOIN measured other ON other.site_id = neighbour_id AND other.date = own.date
GROUP BY own.site_id, own.date, own.temperature
HAVING count(*) >= 2
