-- uses: comment_words
WITH counts AS (
    SELECT
        channel_id, word, count(*) AS occurrences,
        count(*) OVER (PARTITION BY word) AS channels_using,
        count(DISTINCT channel_id) OVER () AS channels
    FROM comment_words
    WHERE channel_id IS NOT NULL
    GROUP BY channel_id, word
)
SELECT
    channel_id,
    (row_number() OVER (PARTITION BY channel_id ORDER BY round(score, 6) DESC, word))::INTEGER AS rank,
    word, occurrences, channels_using, score
FROM (SELECT *, occurrences * ln(channels / channels_using) AS score FROM counts)
WHERE channels_using < channels
QUALIFY rank <= 10
