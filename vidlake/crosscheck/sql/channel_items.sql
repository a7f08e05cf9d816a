-- uses: answers
SELECT
    run_date,
    subject AS requested_id,
    items[-1] ->> 'id' AS channel_id,
    items[-1] ->> '$.snippet.title' AS title,
    items[-1] ->> '$.snippet.description' AS description,
    items[-1] ->> '$.snippet.publishedAt' AS published_at,
    items[-1] ->> '$.snippet.country' AS country,
    coalesce(items[-1] ->> '$.statistics.viewCount', '0') AS view_count,
    coalesce(items[-1] ->> '$.statistics.subscriberCount', '0') AS subscriber_count,
    coalesce(items[-1] ->> '$.statistics.videoCount', '0') AS video_count
FROM answers
WHERE endpoint = 'channel' AND detail = 'snippet,statistics' AND len(items) > 0
