-- uses: video_items
SELECT * EXCLUDE (run_date, request_id, pos), run_date::VARCHAR AS date FROM video_items
