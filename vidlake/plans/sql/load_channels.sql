-- uses: decoded
SELECT
    channel_id, title, description, published_at, country, view_count, subscriber_count,
    video_count, date, 2024 AS year, 1 AS month, 10 AS day
FROM decoded
WHERE entity = 'channel'
