SELECT 'channel' AS entity, year, month, day, count(*) AS row_count
FROM channel_lake GROUP BY GROUPING SETS ((year, month, day), ())
UNION ALL
SELECT 'video', year, month, day, count(*)
FROM video_lake GROUP BY GROUPING SETS ((year, month, day), ())
UNION ALL
SELECT 'comment', year, month, day, count(*)
FROM comment_lake GROUP BY GROUPING SETS ((year, month, day), ())
