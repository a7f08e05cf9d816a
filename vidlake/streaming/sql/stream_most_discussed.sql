-- uses: decoded
SELECT
    window_start,
    (row_number() OVER (
        PARTITION BY window_start ORDER BY count(DISTINCT comment_id) DESC, video_id
    ))::INTEGER AS rank,
    video_id, count(DISTINCT comment_id) AS comments
FROM (
    SELECT
        video_id, comment_id,
        time_bucket(INTERVAL 15 MINUTES, published_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM decoded
    WHERE entity = 'comment' AND video_id IS NOT NULL AND comment_id IS NOT NULL
        AND published_at IS NOT NULL
)
GROUP BY window_start, video_id
QUALIFY rank <= 5
