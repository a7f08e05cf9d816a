SELECT
    channel_id, date, max(title) AS title, max(country) AS country, max(view_count) AS view_count,
    max(subscriber_count) AS subscriber_count, max(video_count) AS video_count
FROM channel_lake
WHERE channel_id IS NOT NULL AND date IS NOT NULL
GROUP BY channel_id, date
