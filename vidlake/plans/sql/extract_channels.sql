-- uses: channel_items
SELECT * EXCLUDE (run_date, requested_id), run_date::VARCHAR AS date FROM channel_items
