SELECT
    'channel' AS entity, channel_id AS entity_id, date, count(*) AS row_count,
    count(DISTINCT (
        title, description, published_at, country, view_count, subscriber_count, video_count
    )) AS version_count,
    count(DISTINCT (year, month, day)) AS load_days
FROM channel_lake WHERE channel_id IS NOT NULL AND date IS NOT NULL
GROUP BY channel_id, date HAVING count(*) > 1
UNION ALL
SELECT
    'video', video_id, date, count(*),
    count(DISTINCT (channel_id, title, description, published_at, view_count, like_count, comment_count)),
    count(DISTINCT (year, month, day))
FROM video_lake WHERE video_id IS NOT NULL AND date IS NOT NULL
GROUP BY video_id, date HAVING count(*) > 1
UNION ALL
SELECT
    'comment', comment_id, NULL, count(*),
    count(DISTINCT (channel_id, video_id, text, author, published_at, like_count)),
    count(DISTINCT (year, month, day))
FROM comment_lake WHERE comment_id IS NOT NULL
GROUP BY comment_id HAVING count(*) > 1
