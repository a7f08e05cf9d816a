-- uses: merged_comments
SELECT
    video_id, count(*) AS comments,
    min(published_at) AS first_published_at, max(published_at) AS last_published_at
FROM merged_comments
ANTI JOIN video_lake USING (video_id)
WHERE video_id IS NOT NULL
GROUP BY video_id
