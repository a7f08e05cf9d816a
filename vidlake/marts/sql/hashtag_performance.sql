-- uses: latest_videos
SELECT
    tag, count(*) AS videos, count(DISTINCT channel_id) AS channels,
    coalesce(sum(view_count), 0)::BIGINT AS total_views, avg(view_count) AS mean_views
FROM (
    SELECT DISTINCT
        video_id, channel_id, view_count,
        lower(unnest(regexp_extract_all(description, '(^|[[:space:]])#([\pL\pM\p{Nd}_]+)', 2))) AS tag
    FROM latest_videos
)
GROUP BY tag
