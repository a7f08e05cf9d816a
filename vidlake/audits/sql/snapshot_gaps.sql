-- uses: merged_videos
SELECT
    here.video_id, here.date + 1 AS gap_start, min(later.date) - 1 AS gap_end,
    (min(later.date) - here.date - 1)::INTEGER AS missing_days
FROM merged_videos AS here
JOIN merged_videos AS later ON later.video_id = here.video_id AND later.date > here.date
GROUP BY here.video_id, here.date
HAVING missing_days > 0
