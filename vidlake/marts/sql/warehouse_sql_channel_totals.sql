-- uses: merged_channels, merged_videos
SELECT
    channel_id, channel.title, country, count(*) AS videos,
    coalesce(sum(video.view_count), 0)::BIGINT AS total_views,
    coalesce(sum(like_count), 0)::BIGINT AS total_likes
FROM merged_videos AS video
LEFT JOIN merged_channels AS channel USING (channel_id, date)
WHERE date = DATE '2024-01-06' AND channel_id IS NOT NULL
GROUP BY ALL
