-- uses: merged_channels
SELECT
    month_start, grouping(country) = 1 AS all_countries, country, count(*) AS channels,
    coalesce(sum(subscriber_count), 0)::BIGINT AS subscribers,
    coalesce(sum(view_count), 0)::BIGINT AS views,
    coalesce(sum(video_count), 0)::BIGINT AS videos
FROM (
    SELECT *, date_trunc('month', date)::DATE AS month_start
    FROM merged_channels
    QUALIFY date = max(date) OVER (PARTITION BY channel_id, month_start)
)
GROUP BY GROUPING SETS ((month_start, country), (month_start))
