WITH source AS (SELECT * REPLACE (0 AS site_id) FROM $staged)
SELECT * EXCLUDE (site_id, row_count) FROM $features
