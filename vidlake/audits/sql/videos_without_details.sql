-- uses: answers, video_items
SELECT run_date, playlist_id, video_id, count(*) AS times_listed
FROM (
    SELECT run_date, subject AS playlist_id, unnest(items) ->> '$.snippet.resourceId.videoId' AS video_id
    FROM answers
    WHERE endpoint = 'playlist'
)
ANTI JOIN video_items USING (run_date, video_id)
WHERE video_id IS NOT NULL
GROUP BY ALL
