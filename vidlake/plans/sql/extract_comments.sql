-- uses: leading_threads
SELECT
    channel_id, video_id, comment_id, text, author,
    published_text AS published_at, likes_text AS like_count
FROM leading_threads
