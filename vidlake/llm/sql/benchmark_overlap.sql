WITH texts AS (
    SELECT is_item, id, regexp_extract_all(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION
        SELECT true, item_id, text FROM benchmark
    )
), ahead AS MATERIALIZED (
    SELECT is_item, id, n, place, list(word) OVER (
        PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (
        SELECT is_item, id, len(words) AS n, unnest(words) AS word,
            generate_subscripts(words, 1) AS place
        FROM texts
    )
), windows AS (
    SELECT id AS item_id, words, len(words) AS size
    FROM ahead
    WHERE is_item AND place <= greatest(n - 9, 1)
), hits AS (
    SELECT id, item_id::VARCHAR AS item_id, unnest(range(place, place + size)) AS place
    FROM (
        SELECT id, place, words[1:size] AS words
        FROM ahead, (SELECT DISTINCT size FROM windows)
        WHERE NOT is_item
    ) JOIN windows USING (words)
)
SELECT id AS doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM texts WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id, n_words
