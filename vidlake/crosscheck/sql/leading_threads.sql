-- uses: threads
SELECT *
FROM threads
QUALIFY bool_and(coalesce(split_part(published_text, 'T', 1) = run_date::VARCHAR, false))
    OVER (PARTITION BY run_date, channel_id, video_id ORDER BY place)
