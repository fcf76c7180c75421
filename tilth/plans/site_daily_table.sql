WITH source AS $readings
SELECT * EXCLUDE (row_count) FROM $features
