-- uses: comment_words
SELECT
    week_start, word, count(*) AS occurrences,
    (sum(count(*)) OVER (PARTITION BY week_start))::BIGINT AS total_words
FROM (SELECT date_trunc('week', published_at)::DATE AS week_start, word FROM comment_words)
WHERE week_start IS NOT NULL
GROUP BY week_start, word
QUALIFY occurrences * 500 >= total_words
