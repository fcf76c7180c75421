WITH source AS $readings
SELECT * EXCLUDE (days, last_date) FROM $seasons
