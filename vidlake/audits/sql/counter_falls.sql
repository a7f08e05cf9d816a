-- uses: merged_channels, merged_videos
WITH readings AS (
    SELECT 'channel' AS entity, channel_id AS entity_id, date, counter, value
    FROM merged_channels UNPIVOT (value FOR counter IN (view_count, subscriber_count, video_count))
    UNION ALL
    SELECT 'video', video_id, date, counter, value
    FROM merged_videos UNPIVOT (value FOR counter IN (view_count, like_count, comment_count))
)
SELECT
    entity, entity_id, date, counter,
    lag(value) OVER (PARTITION BY entity, entity_id, counter ORDER BY date) AS previous_value,
    value, CASE WHEN value = 0 THEN 'hidden' ELSE 'corrected' END AS cause
FROM readings
QUALIFY value < previous_value
