-- uses: decoded
SELECT msg_offset, channel_id, video_id, comment_id, text, author, published_at, like_count
FROM decoded
WHERE entity = 'comment' AND comment_id IS NOT NULL
QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY comment_id)
