-- The great-circle distance between every two different sites that have a position.
SELECT a.site_id, b.site_id AS neighbour_id,
       2 * 6371 * asin(least(1, sqrt(
           pow(sin(radians(a.latitude - b.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * pow(sin(radians(a.longitude - b.longitude) / 2), 2)))) AS distance_km
FROM sites a JOIN sites b ON a.site_id <> b.site_id
WHERE a.latitude + a.longitude + b.latitude + b.longitude IS NOT NULL
