SELECT
    comment_id, max(channel_id) AS channel_id, max(video_id) AS video_id, max(text) AS text,
    max(author) AS author, max(published_at) AS published_at, max(like_count) AS like_count
FROM comment_lake
WHERE comment_id IS NOT NULL
GROUP BY comment_id
