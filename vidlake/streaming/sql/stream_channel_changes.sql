-- uses: decoded, latest_channels
SELECT
    msg_offset, channel_id, baseline.date AS baseline_date, baseline.date IS NULL AS is_new,
    decoded.subscriber_count - baseline.subscriber_count AS subscriber_change,
    coalesce(decoded.title <> baseline.title, false) AS renamed
FROM decoded
LEFT JOIN latest_channels AS baseline USING (channel_id)
WHERE entity = 'channel' AND channel_id IS NOT NULL
