-- uses: merged_comments
SELECT
    video_id, comment_date, count(*) AS comments, count(DISTINCT author) AS authors,
    count(DISTINCT author) FILTER (debut = comment_date) AS new_authors,
    coalesce(sum(like_count), 0)::BIGINT AS likes,
    (sum(count(*)) OVER (PARTITION BY video_id ORDER BY comment_date))::BIGINT AS comments_to_date
FROM (
    SELECT
        *, published_at::DATE AS comment_date,
        min(published_at::DATE) OVER (PARTITION BY video_id, author) AS debut
    FROM merged_comments
    WHERE video_id IS NOT NULL AND published_at IS NOT NULL
)
GROUP BY video_id, comment_date
