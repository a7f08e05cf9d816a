-- uses: leading_threads, uploads
SELECT
    channel_id, video_id, comment_id, text, author, published_at, like_count,
    year(run_date)::INTEGER AS year, month(run_date)::INTEGER AS month, day(run_date)::INTEGER AS day
FROM leading_threads
SEMI JOIN uploads USING (run_date, channel_id, video_id)
