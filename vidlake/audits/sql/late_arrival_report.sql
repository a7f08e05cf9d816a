SELECT
    entity, year, month, day, lag_days, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY entity, year, month, day) AS share
FROM (
    SELECT *, (try(make_date(year, month, day)) - date)::INTEGER AS lag_days
    FROM (
        SELECT 'channel' AS entity, year, month, day, date FROM channel_lake
        UNION ALL SELECT 'video', year, month, day, date FROM video_lake
        UNION ALL SELECT 'comment', year, month, day, published_at::DATE FROM comment_lake
    )
)
GROUP BY entity, year, month, day, lag_days
