-- uses: merged_videos
WITH titled AS (
    SELECT
        video_id, date, title, row_number() OVER history AS place,
        count(*) OVER (PARTITION BY video_id) AS dates
    FROM merged_videos
    WHERE title IS NOT NULL
    WINDOW history AS (PARTITION BY video_id ORDER BY date)
    QUALIFY title IS DISTINCT FROM lag(title) OVER history
)
SELECT
    video_id, (row_number() OVER history)::INTEGER AS version, title,
    date AS valid_from, lead(date) OVER history AS valid_to,
    coalesce(lead(place) OVER history, dates + 1) - place AS snapshot_days
FROM titled
WINDOW history AS (PARTITION BY video_id ORDER BY date)
