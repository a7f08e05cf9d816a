-- uses: video_items, uploads
SELECT
    channel_id, video_id, title, description,
    try_cast(regexp_extract(published_at, '^\d{4}-\d\d-\d\d.*') AS TIMESTAMPTZ) AS published_at,
    try_cast(regexp_extract(view_count, '^ *[+-]?\d+ *$') AS BIGINT) AS view_count,
    try_cast(regexp_extract(like_count, '^ *[+-]?\d+ *$') AS BIGINT) AS like_count,
    try_cast(regexp_extract(comment_count, '^ *[+-]?\d+ *$') AS BIGINT) AS comment_count,
    run_date AS date,
    year(run_date)::INTEGER AS year, month(run_date)::INTEGER AS month, day(run_date)::INTEGER AS day
FROM video_items
SEMI JOIN uploads USING (run_date, channel_id, video_id)
QUALIFY row_number() OVER (PARTITION BY run_date, channel_id, video_id ORDER BY request_id DESC, pos) = 1
