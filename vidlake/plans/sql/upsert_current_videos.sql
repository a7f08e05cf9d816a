-- uses: decoded
SELECT
    channel_id, video_id, title, description, published_at, view_count, like_count, comment_count, date
FROM (SELECT * FROM video_lake UNION ALL BY NAME SELECT * FROM decoded WHERE entity = 'video')
WHERE video_id IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY video_id
    ORDER BY
        date DESC, view_count DESC NULLS LAST, like_count DESC NULLS LAST,
        comment_count DESC NULLS LAST, channel_id DESC NULLS LAST, title DESC NULLS LAST,
        description DESC NULLS LAST, published_at DESC NULLS LAST
) = 1
