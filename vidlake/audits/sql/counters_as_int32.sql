-- uses: messages
WITH digits AS (
    SELECT
        msg_offset, j ->> 'channel_id' AS channel_id,
        [
            regexp_extract(j ->> name, '^ *([+-]?\d+)(\.\d*)? *$', 1)
            FOR name IN ['view_count', 'subscriber_count', 'video_count']
        ] AS counters
    FROM messages
    WHERE entity = 'channel'
)
SELECT
    msg_offset, channel_id,
    try_cast(counters[1] AS INTEGER) AS view_count,
    try_cast(counters[2] AS INTEGER) AS subscriber_count,
    try_cast(counters[3] AS INTEGER) AS video_count,
    len([1 FOR text IN counters IF text <> '' AND try_cast(text AS INTEGER) IS NULL]) > 0 AS overflowed
FROM digits
