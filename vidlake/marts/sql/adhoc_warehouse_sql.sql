-- uses: merged_channels, merged_videos, merged_comments
SELECT
    comment.video_id, video.title AS video_title, channel.title AS channel_title, video.view_count,
    count(*) AS comments, count(DISTINCT author) AS authors
FROM merged_comments AS comment
LEFT JOIN merged_videos AS video ON video.video_id = comment.video_id AND video.date = DATE '2024-01-06'
LEFT JOIN merged_channels AS channel ON channel.channel_id = video.channel_id AND channel.date = video.date
WHERE comment.published_at::DATE BETWEEN DATE '2024-01-01' AND DATE '2024-01-06'
    AND comment.video_id IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 3
