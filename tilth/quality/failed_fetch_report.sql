WITH last_attempts AS (
    SELECT *, count(*) OVER request AS attempts, count(*) FILTER (http_status = 429) OVER request AS rate_limited
    FROM archive_responses
    WINDOW request AS (PARTITION BY request_id)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC, response_id DESC) = 1
)
SELECT request_id, site_id, start_date, end_date, attempts, rate_limited,
       CASE WHEN coalesce(http_status, 429) <> 429 THEN 'refused'
            WHEN attempt >= 5 THEN 'gave_up'
            ELSE 'pending' END AS outcome,
       (SELECT min(later.fetched_at)
        FROM archive_responses later
        WHERE later.http_status = 200 AND later.site_id = failed.site_id AND later.fetched_at >= failed.fetched_at
          AND later.start_date <= failed.start_date AND later.end_date >= failed.end_date) AS recovered_at
FROM last_attempts failed
WHERE http_status IS DISTINCT FROM 200
