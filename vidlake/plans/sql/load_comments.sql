-- uses: decoded
SELECT
    channel_id, video_id, comment_id, text, author, published_at, like_count,
    2024 AS year, 1 AS month, 10 AS day
FROM decoded
WHERE entity = 'comment'
