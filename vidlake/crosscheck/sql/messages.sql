-- The messages of all topics, with their JSON object in j, or null if they hold none.
SELECT entity, msg_offset, received_at, value, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS j
FROM (
    SELECT *, try_cast(try(decode(value)) AS JSON) AS parsed
    FROM (
        SELECT 'channel' AS entity, * FROM channel_messages
        UNION ALL SELECT 'video', * FROM video_messages
        UNION ALL SELECT 'comment', * FROM comment_messages
    )
)
