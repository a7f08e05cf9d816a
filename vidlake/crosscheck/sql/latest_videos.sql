-- uses: merged_videos
SELECT * FROM merged_videos QUALIFY date = max(date) OVER (PARTITION BY video_id)
