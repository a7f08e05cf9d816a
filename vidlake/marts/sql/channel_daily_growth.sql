-- uses: merged_channels
SELECT
    *,
    (sum(subscriber_gain) OVER week)::BIGINT AS subscriber_gain_7d,
    (sum(view_gain) OVER week)::BIGINT AS view_gain_7d
FROM (
    SELECT
        here.channel_id, here.date, here.subscriber_count,
        (here.date - earlier.date)::INTEGER AS days_elapsed,
        here.subscriber_count - earlier.subscriber_count AS subscriber_gain,
        here.view_count - earlier.view_count AS view_gain
    FROM merged_channels AS here
    ASOF LEFT JOIN merged_channels AS earlier
        ON earlier.channel_id = here.channel_id AND earlier.date < here.date
)
WINDOW week AS (PARTITION BY channel_id ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING)
