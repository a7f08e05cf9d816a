-- uses: merged_channels, merged_videos, merged_comments
SELECT
    channel_id, date, subscriber_count, ifnull(videos, 0) AS videos,
    ifnull(video_views, 0)::BIGINT AS video_views, ifnull(comments, 0) AS comments,
    ifnull(commenters, 0) AS commenters
FROM merged_channels
FULL JOIN (
    SELECT channel_id, date, count(*) AS videos, sum(view_count) AS video_views
    FROM merged_videos
    GROUP BY ALL
) USING (channel_id, date)
FULL JOIN (
    SELECT
        channel_id, published_at::DATE AS date, count(*) AS comments,
        count(DISTINCT author) AS commenters
    FROM merged_comments
    GROUP BY ALL
) USING (channel_id, date)
WHERE channel_id IS NOT NULL AND date IS NOT NULL
