-- uses: merged_videos, latest_videos
SELECT
    video.video_id, video.channel_id, video.title, video.date AS last_seen, video.view_count,
    count(DISTINCT other.date) AS missed_runs
FROM latest_videos AS video
JOIN merged_videos AS other ON other.channel_id = video.channel_id AND other.date > video.date
GROUP BY ALL
