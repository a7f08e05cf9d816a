-- uses: merged_comments
SELECT
    video_id,
    (row_number() OVER (
        PARTITION BY video_id ORDER BY like_count DESC NULLS LAST, published_at NULLS LAST, comment_id
    ))::INTEGER AS rank,
    comment_id, author, text, published_at, like_count
FROM merged_comments
WHERE video_id IS NOT NULL
QUALIFY rank <= 3
