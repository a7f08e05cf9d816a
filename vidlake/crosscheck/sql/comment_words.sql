-- uses: merged_comments
SELECT
    channel_id, published_at,
    unnest(regexp_extract_all(lower(text), '\p{L}[\p{L}\p{M}\p{Nd}]*')) AS word
FROM merged_comments
