-- uses: answers
SELECT
    run_date, request_id, pos, channel_id,
    item ->> 'id' AS video_id,
    item ->> '$.snippet.title' AS title,
    item ->> '$.snippet.description' AS description,
    item ->> '$.snippet.publishedAt' AS published_at,
    coalesce(item ->> '$.statistics.viewCount', '0') AS view_count,
    coalesce(item ->> '$.statistics.likeCount', '0') AS like_count,
    coalesce(item ->> '$.statistics.commentCount', '0') AS comment_count
FROM (
    SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS pos
    FROM answers
    WHERE endpoint = 'video'
)
