-- uses: merged_comments
SELECT *, (position - 1) // 100 AS page_no
FROM (
    SELECT
        video_id, comment_id, published_at,
        row_number() OVER (
            PARTITION BY video_id ORDER BY published_at DESC NULLS LAST, comment_id
        ) AS position
    FROM merged_comments
    WHERE video_id IS NOT NULL
)
