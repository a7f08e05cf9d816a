-- uses: messages
SELECT
    *,
    j ->> 'channel_id' AS channel_id,
    j ->> 'video_id' AS video_id,
    j ->> 'comment_id' AS comment_id,
    j ->> 'title' AS title,
    j ->> 'description' AS description,
    j ->> 'country' AS country,
    j ->> 'text' AS text,
    j ->> 'author' AS author,
    try_cast(regexp_extract(j ->> 'published_at', '^\d{4}-\d\d-\d\d.*') AS TIMESTAMPTZ) AS published_at,
    try_cast(regexp_extract(j ->> 'date', '^\d{4}-\d\d-\d\d$') AS DATE) AS date,
    try_cast(regexp_extract(j ->> 'view_count', '^ *[+-]?\d+ *$') AS BIGINT) AS view_count,
    try_cast(regexp_extract(j ->> 'subscriber_count', '^ *[+-]?\d+ *$') AS BIGINT) AS subscriber_count,
    try_cast(regexp_extract(j ->> 'video_count', '^ *[+-]?\d+ *$') AS BIGINT) AS video_count,
    try_cast(regexp_extract(j ->> 'like_count', '^ *[+-]?\d+ *$') AS BIGINT) AS like_count,
    try_cast(regexp_extract(j ->> 'comment_count', '^ *[+-]?\d+ *$') AS BIGINT) AS comment_count
FROM messages
