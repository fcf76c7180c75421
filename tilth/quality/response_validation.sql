SELECT response_id, site_id, outcome,
       CASE WHEN outcome = 'usable' THEN year END AS year,
       CASE WHEN outcome = 'usable' THEN hourly_rows END AS hourly_rows,
       CASE WHEN outcome = 'usable' THEN daily_rows END AS daily_rows
FROM $validated
