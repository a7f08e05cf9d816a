-- uses: merged_channels, merged_videos
SELECT
    channel_id, date,
    max(channel.video_count) AS reported_videos, count(video.video_id) AS collected_videos,
    max(channel.view_count) AS reported_views,
    coalesce(sum(video.view_count), 0)::BIGINT AS collected_views,
    CASE
        WHEN reported_videos IS NULL THEN 'no_report'
        WHEN collected_videos < reported_videos THEN 'missing_videos'
        WHEN collected_videos > reported_videos THEN 'extra_videos'
        ELSE 'complete'
    END AS status
FROM merged_channels AS channel
FULL JOIN merged_videos AS video USING (channel_id, date)
WHERE channel_id IS NOT NULL
GROUP BY channel_id, date
