-- uses: decoded
WITH usable AS (
    SELECT msg_offset, video_id, date, view_count
    FROM decoded
    WHERE entity = 'video' AND video_id IS NOT NULL AND date IS NOT NULL AND view_count IS NOT NULL
)
SELECT
    *, view_count - lag(view_count) OVER arrival AS view_gain,
    (date - lag(date) OVER arrival)::INTEGER AS days_elapsed
FROM usable
WHERE NOT EXISTS (
    SELECT 1
    FROM usable AS earlier
    WHERE earlier.video_id = usable.video_id AND earlier.msg_offset < usable.msg_offset
        AND earlier.date >= usable.date
)
WINDOW arrival AS (PARTITION BY video_id ORDER BY msg_offset)
