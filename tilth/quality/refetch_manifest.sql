WITH wanted AS (
    SELECT site_id, CAST(unnest(range(first_year, last_year + 1)) AS INTEGER) AS year FROM sites
), present AS (
    SELECT site_id, year(t) AS year, count(DISTINCT date_trunc('hour', t)) AS hours FROM $staged GROUP BY ALL
)
SELECT site_id, year, make_date(year, 1, 1) AS start_date, make_date(year, 12, 31) AS end_date,
       24 * (end_date - start_date + 1) AS expected_hours, coalesce(hours, 0) AS present_hours,
       CASE present_hours WHEN 0 THEN 'missing' WHEN expected_hours THEN 'complete' ELSE 'partial' END AS status
FROM wanted LEFT JOIN present USING (site_id, year)
