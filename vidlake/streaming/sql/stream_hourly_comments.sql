-- uses: decoded
SELECT
    channel_id, date_trunc('hour', published_at) AS hour_start, count(*) AS deliveries,
    count(DISTINCT comment_id) AS comments,
    count(*) FILTER (received_at > published_at + INTERVAL 1 HOUR) AS late_deliveries
FROM decoded
WHERE entity = 'comment' AND channel_id IS NOT NULL AND comment_id IS NOT NULL
    AND published_at IS NOT NULL
GROUP BY ALL
