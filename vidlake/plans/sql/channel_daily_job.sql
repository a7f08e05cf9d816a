-- uses: channel_items
SELECT
    channel_id, title, description,
    try_cast(regexp_extract(published_at, '^\d{4}-\d\d-\d\d.*') AS TIMESTAMPTZ) AS published_at,
    country,
    try_cast(regexp_extract(view_count, '^ *[+-]?\d+ *$') AS BIGINT) AS view_count,
    try_cast(regexp_extract(subscriber_count, '^ *[+-]?\d+ *$') AS BIGINT) AS subscriber_count,
    try_cast(regexp_extract(video_count, '^ *[+-]?\d+ *$') AS BIGINT) AS video_count,
    run_date AS date,
    year(run_date)::INTEGER AS year, month(run_date)::INTEGER AS month, day(run_date)::INTEGER AS day
FROM channel_items
WHERE requested_id IN (SELECT channel_id FROM tracked_channels)
