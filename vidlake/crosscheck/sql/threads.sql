-- uses: walked
-- Every thread that tokens lead to, numbered by place in reading order.
SELECT
    run_date, channel_id, subject AS video_id, page_no, pos = len(items) AS ends_page,
    row_number() OVER (PARTITION BY run_date, channel_id, subject ORDER BY page_no, pos) AS place,
    item ->> 'id' AS comment_id,
    item ->> '$.snippet.topLevelComment.snippet.textDisplay' AS text,
    item ->> '$.snippet.topLevelComment.snippet.authorDisplayName' AS author,
    item ->> '$.snippet.topLevelComment.snippet.publishedAt' AS published_text,
    item ->> '$.snippet.topLevelComment.snippet.likeCount' AS likes_text,
    try_cast(regexp_extract(published_text, '^\d{4}-\d\d-\d\d.*') AS TIMESTAMPTZ) AS published_at,
    try_cast(regexp_extract(likes_text, '^ *[+-]?\d+ *$') AS BIGINT) AS like_count
FROM (
    SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS pos
    FROM walked
    WHERE endpoint = 'comment'
)
