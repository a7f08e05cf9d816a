-- uses: walked
SELECT run_date, playlist_id, page_no, pos, item ->> '$.snippet.resourceId.videoId' AS video_id
FROM (
    SELECT
        run_date, subject AS playlist_id, page_no, unnest(items) AS item,
        (generate_subscripts(items, 1) - 1)::INTEGER AS pos
    FROM walked
    WHERE endpoint = 'playlist'
)
