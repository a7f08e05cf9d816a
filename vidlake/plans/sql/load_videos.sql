-- uses: decoded
SELECT
    channel_id, video_id, title, description, published_at, view_count, like_count, comment_count,
    date, 2024 AS year, 1 AS month, 10 AS day
FROM decoded
WHERE entity = 'video'
