-- uses: merged_comments
SELECT
    trim(regexp_replace(lower(text), '[[:space:]]+', ' ', 'g'), ' ') AS wording,
    count(*) AS comments, count(DISTINCT video_id) AS videos,
    count(DISTINCT channel_id) AS channels, count(DISTINCT author) AS authors,
    min(published_at) AS first_seen, max(published_at) AS last_seen
FROM merged_comments
WHERE length(wording) >= 30
GROUP BY wording
HAVING videos >= 3
