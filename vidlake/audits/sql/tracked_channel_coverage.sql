-- uses: merged_channels
WITH known AS (
    SELECT
        id,
        (SELECT count(*) FROM tracked_channels WHERE channel_id = id) AS times_listed,
        (SELECT count(*) FROM merged_channels WHERE channel_id = id) AS snapshot_days,
        (SELECT max(date) FROM merged_channels WHERE channel_id = id) AS last_snapshot,
        (SELECT min(channel_id) FROM merged_channels WHERE lower(channel_id) = lower(id)) AS spelling
    FROM (SELECT channel_id AS id FROM tracked_channels UNION SELECT channel_id FROM merged_channels)
)
SELECT
    id AS channel_id,
    CASE
        WHEN times_listed = 0 THEN 'not_listed'
        WHEN snapshot_days > 0 THEN 'collected'
        WHEN spelling IS NULL THEN 'never_collected'
        ELSE 'mistyped'
    END AS status,
    times_listed, snapshot_days, last_snapshot,
    CASE WHEN status = 'mistyped' THEN spelling END AS probably_meant
FROM known
