-- uses: decoded
SELECT
    entity, msg_offset, received_at,
    CASE
        WHEN coalesce(octet_length(value), 0) = 0 THEN 'no_value'
        WHEN j IS NULL THEN 'not_object'
        WHEN (j ->> (entity || '_id')) IS NULL THEN 'missing_key'
        WHEN entity <> 'comment' AND (j ->> 'date') IS NULL THEN 'missing_key'
        WHEN (j ->> 'published_at') IS NOT NULL AND published_at IS NULL THEN 'bad_time'
        WHEN entity <> 'comment' AND date IS NULL THEN 'bad_time'
        WHEN entity <> 'comment' AND (j ->> 'view_count') IS NOT NULL AND view_count IS NULL
            OR entity = 'channel' AND (j ->> 'subscriber_count') IS NOT NULL AND subscriber_count IS NULL
            OR entity = 'channel' AND (j ->> 'video_count') IS NOT NULL AND video_count IS NULL
            OR entity <> 'channel' AND (j ->> 'like_count') IS NOT NULL AND like_count IS NULL
            OR entity = 'video' AND (j ->> 'comment_count') IS NOT NULL AND comment_count IS NULL
            THEN 'bad_counter'
    END AS reason
FROM decoded
WHERE reason IS NOT NULL
