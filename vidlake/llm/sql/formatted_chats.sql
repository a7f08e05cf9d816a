WITH turns AS (
    SELECT *, '<|im_start|>' || role || chr(10) || text || '<|im_end|>' || chr(10) AS rendered,
        row_number() OVER in_order AS place, sum(length(rendered)) OVER in_order - 1 AS ends
    FROM (
        SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
        FROM conversations
    )
    WINDOW in_order AS (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, md5(text))
), chats AS (
    SELECT conv_id, list([role, text] ORDER BY place) AS messages,
        string_agg(rendered, '' ORDER BY place) AS whole,
        list({'start': (ends - length(text || '<|im_end|>'))::INTEGER, 'end': ends::INTEGER}
            ORDER BY place) FILTER (role = 'assistant') AS spans
    FROM turns
    GROUP BY conv_id
)
SELECT conv_id, 0 AS part, len(messages)::INTEGER AS n_turns, whole AS text,
    coalesce(spans, []) AS loss_spans
FROM chats own
WHERE NOT EXISTS (
    FROM chats other
    WHERE other.messages[1:len(own.messages)] = own.messages
        AND (len(other.messages) > len(own.messages) OR other.conv_id < own.conv_id)
)
