-- uses: overlapping_audiences
WITH RECURSIVE edges AS (
    SELECT channel_a AS source, channel_b AS target FROM overlapping_audiences
    UNION ALL
    SELECT channel_b, channel_a FROM overlapping_audiences
), reach AS (
    SELECT channel_id, channel_id AS other
    FROM comment_lake
    WHERE channel_id IS NOT NULL AND author IS NOT NULL
    UNION
    SELECT channel_id, target FROM reach JOIN edges ON source = other
)
SELECT
    channel_id, min(other) AS community_id, count(*) AS community_size,
    (SELECT count(*) FROM edges WHERE source = channel_id) AS links
FROM reach
GROUP BY channel_id
