-- uses: merged_comments
WITH days AS (
    SELECT DISTINCT channel_id, author, published_at::DATE AS date
    FROM merged_comments
    WHERE published_at IS NOT NULL
), runs AS (
    SELECT channel_id, author, run, count(*) AS length
    FROM (
        SELECT *, date - (row_number() OVER (PARTITION BY channel_id, author ORDER BY date))::INTEGER AS run
        FROM days
    )
    GROUP BY ALL
), authors AS (
    SELECT
        channel_id, author, count(*) AS comments, count(DISTINCT video_id) AS videos,
        coalesce(sum(like_count), 0)::BIGINT AS likes
    FROM merged_comments
    WHERE channel_id IS NOT NULL AND author IS NOT NULL
    GROUP BY ALL
)
SELECT
    channel_id,
    (row_number() OVER (PARTITION BY channel_id ORDER BY comments DESC, likes DESC, author))::INTEGER AS rank,
    author, comments, videos, likes, coalesce(streak, 0)::INTEGER AS longest_streak
FROM authors
LEFT JOIN (SELECT channel_id, author, max(length) AS streak FROM runs GROUP BY ALL) USING (channel_id, author)
QUALIFY rank <= 10
