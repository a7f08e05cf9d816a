-- uses: playlist_items
SELECT
    run_date, playlist_id, ((place - 1) // 50)::INTEGER AS batch_no, count(*)::INTEGER AS id_count,
    string_agg(video_id, ',' ORDER BY place) AS ids
FROM (
    SELECT *, row_number() OVER (PARTITION BY run_date, playlist_id ORDER BY page_no, pos) AS place
    FROM playlist_items
    WHERE video_id IS NOT NULL
)
GROUP BY ALL
