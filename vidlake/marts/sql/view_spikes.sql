-- uses: daily_views
WITH gains AS (
    SELECT today.video_id, today.date, today.view_count - yesterday.view_count AS view_gain
    FROM daily_views AS today
    JOIN daily_views AS yesterday
        ON yesterday.video_id = today.video_id AND yesterday.date = today.date - 1
)
SELECT today.*, median(earlier.view_gain) AS baseline, today.view_gain / baseline AS ratio
FROM gains AS today
JOIN gains AS earlier
    ON earlier.video_id = today.video_id AND earlier.date BETWEEN today.date - 7 AND today.date - 1
GROUP BY today.video_id, today.date, today.view_gain
HAVING count(*) >= 4 AND baseline > 0 AND today.view_gain >= 5 * baseline
