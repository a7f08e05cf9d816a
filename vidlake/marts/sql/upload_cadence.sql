WITH videos AS (
    SELECT max(channel_id) AS channel_id, max(published_at) AS published_at
    FROM video_lake
    WHERE video_id IS NOT NULL
    GROUP BY video_id
), gaps AS (
    SELECT *, (epoch_us(published_at) - epoch_us(lag(published_at) OVER uploads)) / 3600e6 AS gap
    FROM videos
    WHERE channel_id IS NOT NULL AND published_at IS NOT NULL
    WINDOW uploads AS (PARTITION BY channel_id ORDER BY published_at)
)
SELECT
    channel_id, count(*) AS videos,
    min(published_at) AS first_upload, max(published_at) AS last_upload,
    median(gap) AS median_gap_hours, max(gap) AS longest_gap_hours
FROM gaps
GROUP BY channel_id
