WITH visits AS (
    SELECT
        channel_id, author, date_trunc('week', published_at)::DATE AS week,
        date_trunc('week', min(published_at) OVER (PARTITION BY channel_id, author))::DATE AS cohort_week
    FROM comment_lake
    WHERE channel_id IS NOT NULL AND author IS NOT NULL AND published_at IS NOT NULL
), cohorts AS (
    SELECT channel_id, cohort_week, count(DISTINCT author) AS cohort_size FROM visits GROUP BY ALL
)
SELECT
    channel_id, cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later, cohort_size,
    count(DISTINCT author) AS active_authors, active_authors / cohort_size AS retention
FROM visits
JOIN cohorts USING (channel_id, cohort_week)
GROUP BY channel_id, cohort_week, weeks_later, cohort_size
