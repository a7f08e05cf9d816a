-- uses: messages
SELECT
    entity, field,
    field IN ('channel_id', 'published_at') OR CASE entity
        WHEN 'channel' THEN field IN (
            'title', 'description', 'country', 'view_count', 'subscriber_count', 'video_count', 'date'
        )
        WHEN 'video' THEN field IN (
            'video_id', 'title', 'description', 'view_count', 'like_count', 'comment_count', 'date'
        )
        ELSE field IN ('video_id', 'comment_id', 'text', 'author', 'like_count')
    END AS declared,
    count(*) AS message_count,
    count(*) FILTER (kind = 'VARCHAR') AS as_string,
    count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS as_number,
    count(*) FILTER (kind = 'NULL') AS as_null,
    count(*) FILTER (kind IN ('OBJECT', 'ARRAY', 'BOOLEAN')) AS as_other
FROM (
    SELECT entity, msg_offset, entry.key AS field, arg_max(entry.type, entry.id) AS kind
    FROM messages, json_each(messages.j) AS entry
    GROUP BY ALL
)
GROUP BY ALL
