SELECT CAST(ingested_at AS DATE) AS load_date, district_id, count(*) AS row_count,
       count(DISTINCT (site_id, ingested_at)) AS loads, count(*) - count(t) AS invalid_times,
       count(*) - count(temperature_2m) AS null_temperatures, min(t) AS oldest_time, max(t) AS newest_time
FROM $staged LEFT JOIN sites USING (site_id)
GROUP BY ALL
