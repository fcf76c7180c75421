SELECT site_id,
       CAST(row_number() OVER (PARTITION BY site_id ORDER BY round(distance_km, 6), neighbour_id) AS INTEGER) AS place,
       neighbour_id, distance_km
FROM $site_distances
WHERE distance_km <= 50
QUALIFY place <= 3
