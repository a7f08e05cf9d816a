-- The attempts at all endpoints, with their body in j if it is a JSON object.
SELECT *, CASE WHEN try(json_type(body)) = 'OBJECT' THEN try_cast(body AS JSON) END AS j
FROM (
    SELECT
        'channel' AS endpoint, request_id, run_date, channel_id, channel_id AS subject,
        sections AS detail, status, body
    FROM channel_pages
    UNION ALL
    SELECT 'playlist', request_id, run_date, NULL, playlist_id, page_token, status, body
    FROM playlist_pages
    UNION ALL
    SELECT 'video', request_id, run_date, channel_id, channel_id, batch_tag, status, body
    FROM video_pages
    UNION ALL
    SELECT 'comment', request_id, run_date, channel_id, video_id, page_token, status, body
    FROM comment_pages
)
