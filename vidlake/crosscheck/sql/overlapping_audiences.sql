WITH audience AS (
    SELECT *, count(*) OVER (PARTITION BY channel_id) AS size
    FROM (SELECT DISTINCT channel_id, author FROM comment_lake)
    WHERE channel_id IS NOT NULL AND author IS NOT NULL
)
SELECT
    a.channel_id AS channel_a, b.channel_id AS channel_b, a.size AS authors_a, b.size AS authors_b,
    count(*) AS shared_authors
FROM audience AS a
JOIN audience AS b ON a.author = b.author AND a.channel_id < b.channel_id
GROUP BY ALL
HAVING count(*) >= 2 AND 20 * count(*) >= a.size + b.size - count(*)
