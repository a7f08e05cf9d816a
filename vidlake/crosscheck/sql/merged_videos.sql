SELECT
    video_id, date, max(channel_id) AS channel_id, max(title) AS title,
    max(description) AS description, max(published_at) AS published_at,
    max(view_count) AS view_count, max(like_count) AS like_count,
    max(comment_count) AS comment_count
FROM video_lake
WHERE video_id IS NOT NULL AND date IS NOT NULL
GROUP BY video_id, date
