-- uses: latest_videos
SELECT
    channel_id,
    (row_number() OVER (
        PARTITION BY channel_id ORDER BY engagement DESC, view_count DESC, video_id
    ))::INTEGER AS rank,
    video_id, title, view_count, engagement
FROM (
    SELECT *, (coalesce(like_count, 0) + coalesce(comment_count, 0)) / view_count AS engagement
    FROM latest_videos
    WHERE channel_id IS NOT NULL AND view_count > 0
)
QUALIFY rank <= 10
