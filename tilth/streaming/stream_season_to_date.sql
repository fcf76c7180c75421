WITH source AS $readings
SELECT site_id, CAST(year AS INTEGER) AS year, days, last_date, GDD, precipitation, drought_index FROM $seasons
