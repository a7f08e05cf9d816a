-- uses: merged_comments
SELECT
    channel_id, isodow(published_at)::INTEGER AS weekday, hour(published_at)::INTEGER AS hour,
    count(*) AS comments, count(*) / sum(count(*)) OVER (PARTITION BY channel_id) AS share
FROM merged_comments
WHERE channel_id IS NOT NULL AND published_at IS NOT NULL
GROUP BY channel_id, weekday, hour
