-- uses: merged_comments, merged_videos
SELECT
    comment_id, comment.video_id, comment.published_at,
    video.date AS snapshot_date, video.title AS video_title, video.view_count
FROM merged_comments AS comment
LEFT JOIN merged_videos AS video
    ON video.video_id = comment.video_id AND video.date <= comment.published_at::DATE
QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY video.date DESC) = 1
