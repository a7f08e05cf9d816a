-- uses: threads
WITH marked AS (
    SELECT
        *, run_date - 1 AS target,
        min(page_no) FILTER (ends_page AND published_at::DATE < run_date - 1)
            OVER (PARTITION BY run_date, channel_id, video_id) AS last_page
    FROM threads
)
SELECT
    channel_id, video_id, comment_id, text, author, published_at, like_count,
    year(target)::INTEGER AS year, month(target)::INTEGER AS month, day(target)::INTEGER AS day
FROM marked
WHERE page_no <= coalesce(last_page, page_no) AND published_at::DATE = target AND comment_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_date, channel_id, video_id, comment_id ORDER BY place) = 1
