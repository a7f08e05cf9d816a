-- uses: decoded
SELECT
    channel_id, video_id, comment_id, text, author, published_at, like_count,
    CASE
        WHEN count(msg_offset) OVER (PARTITION BY comment_id) = 0 THEN 'kept'
        WHEN count(year) OVER (PARTITION BY comment_id) = 0 THEN 'inserted'
        ELSE 'updated'
    END AS outcome
FROM (SELECT * FROM comment_lake UNION ALL BY NAME SELECT * FROM decoded WHERE entity = 'comment')
WHERE comment_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY comment_id
    ORDER BY
        msg_offset DESC NULLS LAST, year DESC, month DESC, day DESC, like_count DESC NULLS LAST,
        channel_id DESC NULLS LAST, video_id DESC NULLS LAST, text DESC NULLS LAST,
        author DESC NULLS LAST, published_at DESC NULLS LAST
) = 1
