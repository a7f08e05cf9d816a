-- uses: daily_views
WITH calendar AS (
    SELECT video_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM daily_views
    GROUP BY video_id
)
SELECT
    calendar.video_id, calendar.date, earlier.date = calendar.date AS observed,
    earlier.view_count AS carried_views,
    earlier.view_count + (later.view_count - earlier.view_count) * (calendar.date - earlier.date)
        / greatest(later.date - earlier.date, 1) AS interpolated_views
FROM calendar
ASOF JOIN daily_views AS earlier ON earlier.video_id = calendar.video_id AND earlier.date <= calendar.date
ASOF JOIN daily_views AS later ON later.video_id = calendar.video_id AND later.date >= calendar.date
