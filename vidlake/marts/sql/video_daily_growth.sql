-- uses: merged_videos
SELECT
    here.video_id, here.date, here.channel_id, here.view_count,
    (here.date - earlier.date)::INTEGER AS days_elapsed,
    here.view_count - earlier.view_count AS view_gain,
    here.like_count - earlier.like_count AS like_gain,
    here.comment_count - earlier.comment_count AS comment_gain,
    view_gain / days_elapsed AS views_per_day
FROM merged_videos AS here
ASOF LEFT JOIN merged_videos AS earlier ON earlier.video_id = here.video_id AND earlier.date < here.date
