-- uses: attempts
SELECT
    endpoint, run_date, subject, detail, count(*) OVER request AS attempts,
    request_id AS last_request_id, status AS last_status, j ->> '$.error.errors[0].reason' AS reason
FROM attempts
WINDOW request AS (PARTITION BY endpoint, run_date, channel_id, subject, detail)
QUALIFY request_id = max(request_id) OVER request AND count(*) FILTER (status = 200) OVER request = 0
