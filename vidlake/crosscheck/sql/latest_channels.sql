-- uses: merged_channels
SELECT * FROM merged_channels QUALIFY date = max(date) OVER (PARTITION BY channel_id)
