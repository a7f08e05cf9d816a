-- uses: merged_channels, merged_videos
WITH countries AS (
    SELECT channel_id, arg_max(country, date) AS country
    FROM merged_channels
    WHERE country IS NOT NULL
    GROUP BY channel_id
), gains AS (
    SELECT
        today.date, coalesce(countries.country, 'unknown') AS country, today.video_id,
        today.view_count - yesterday.view_count AS view_gain
    FROM merged_videos AS today
    JOIN merged_videos AS yesterday
        ON yesterday.video_id = today.video_id AND yesterday.date = today.date - 1
    LEFT JOIN countries ON countries.channel_id = today.channel_id
), chart AS (
    SELECT *, row_number() OVER (PARTITION BY date, country ORDER BY view_gain DESC, video_id) AS rank
    FROM gains
    WHERE view_gain > 0
    QUALIFY rank <= 20
)
SELECT
    today.date, today.country, today.rank::INTEGER AS rank, today.video_id, today.view_gain,
    yesterday.rank::INTEGER AS previous_rank
FROM chart AS today
LEFT JOIN chart AS yesterday
    ON yesterday.country = today.country AND yesterday.video_id = today.video_id
    AND yesterday.date = today.date - 1
