-- uses: threads, leading_threads
SELECT
    run_date, channel_id, video_id, count(DISTINCT threads.comment_id) AS published,
    published - count(DISTINCT kept.comment_id) AS missed
FROM threads
LEFT JOIN leading_threads AS kept USING (run_date, channel_id, video_id, place)
WHERE split_part(threads.published_text, 'T', 1) = run_date::VARCHAR
GROUP BY run_date, channel_id, video_id
HAVING missed > 0
