-- uses: merged_videos
SELECT video_id, date, view_count FROM merged_videos WHERE view_count IS NOT NULL
