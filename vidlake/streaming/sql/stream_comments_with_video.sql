-- uses: decoded
SELECT
    comment.msg_offset AS comment_offset, video.msg_offset AS video_offset, comment.video_id,
    comment.comment_id, comment.published_at, video.title AS video_title, video.view_count
FROM decoded AS comment
JOIN decoded AS video ON video.video_id = comment.video_id AND video.date = comment.published_at::DATE
WHERE comment.entity = 'comment' AND video.entity = 'video'
