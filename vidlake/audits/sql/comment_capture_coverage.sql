-- uses: merged_videos, merged_comments
WITH spans AS (
    SELECT
        video_id, min(date) AS first_date, max(date) AS last_date,
        arg_max(comment_count, date) - arg_min(comment_count, date) AS reported_gain
    FROM merged_videos
    WHERE comment_count IS NOT NULL
    GROUP BY video_id
    HAVING count(*) >= 2
)
SELECT
    spans.*, count(comment_id) AS captured,
    CASE WHEN reported_gain > 0 THEN count(comment_id) / reported_gain END AS coverage
FROM spans
LEFT JOIN merged_comments AS comment
    ON comment.video_id = spans.video_id
    AND published_at::DATE > first_date AND published_at::DATE <= last_date
GROUP BY spans.video_id, first_date, last_date, reported_gain
