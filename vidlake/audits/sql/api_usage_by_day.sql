-- uses: attempts
SELECT
    run_date, endpoint, count(*) AS attempts,
    count(DISTINCT (channel_id, subject, detail)) AS requests,
    count(*) FILTER (status IS DISTINCT FROM 200) AS failures,
    count(*) FILTER (status = 200)
        - count(DISTINCT (channel_id, subject, detail)) FILTER (status = 200) AS repeated_successes,
    count(*) FILTER (status = 200 AND j IS NULL) AS unreadable,
    coalesce(sum(json_array_length(j, '$.items')) FILTER (status = 200), 0)::BIGINT AS items_received
FROM attempts
GROUP BY run_date, endpoint
