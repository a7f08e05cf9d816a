-- uses: latest_channels, latest_videos, merged_comments
SELECT
    channel_id, date, title, country, subscriber_count, view_count,
    coalesce(videos, 0) AS videos, coalesce(views, 0)::BIGINT AS video_views,
    coalesce(likes, 0)::BIGINT AS video_likes, top_video_id,
    coalesce(comments, 0) AS comments, coalesce(commenters, 0) AS commenters
FROM latest_channels
LEFT JOIN (
    SELECT
        channel_id, count(*) AS videos, sum(view_count) AS views, sum(like_count) AS likes,
        first(video_id ORDER BY view_count DESC, video_id) FILTER (view_count IS NOT NULL) AS top_video_id
    FROM latest_videos
    GROUP BY channel_id
) USING (channel_id)
LEFT JOIN (
    SELECT channel_id, count(*) AS comments, count(DISTINCT author) AS commenters
    FROM merged_comments
    GROUP BY channel_id
) USING (channel_id)
