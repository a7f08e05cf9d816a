-- uses: merged_videos
SELECT
    channel_id, (date - published_at::DATE)::INTEGER AS age_days, count(*) AS snapshots,
    avg(view_count) AS mean_views, quantile_cont(view_count, 0.25) AS p25_views,
    quantile_cont(view_count, 0.5) AS median_views, quantile_cont(view_count, 0.75) AS p75_views
FROM merged_videos
WHERE channel_id IS NOT NULL AND view_count IS NOT NULL AND age_days BETWEEN 0 AND 29
GROUP BY ALL
