-- uses: attempts
SELECT
    endpoint, request_id, run_date, channel_id, subject, detail, j IS NOT NULL AS readable,
    json_extract(j, '$.items[*]') AS items, nullif(j ->> 'nextPageToken', '') AS next_token
FROM attempts
WHERE status = 200
QUALIFY request_id = max(request_id) OVER (PARTITION BY endpoint, run_date, channel_id, subject, detail)
