-- uses: decoded
WITH paused AS (
    SELECT *, published_at - lag(published_at) OVER (PARTITION BY author ORDER BY published_at) AS pause
    FROM decoded
    WHERE entity = 'comment' AND author IS NOT NULL AND comment_id IS NOT NULL
        AND published_at IS NOT NULL
), numbered AS (
    SELECT
        *,
        count(*) FILTER (pause > INTERVAL 30 MINUTES)
            OVER (PARTITION BY author ORDER BY published_at) AS session_no
    FROM paused
)
SELECT
    author, min(published_at) AS session_start, max(published_at) AS session_end,
    count(DISTINCT comment_id) AS comments, count(DISTINCT video_id) AS videos
FROM numbered
GROUP BY author, session_no
