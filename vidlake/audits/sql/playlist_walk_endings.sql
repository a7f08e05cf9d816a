-- uses: attempts, answers, walked
WITH reached AS (
    SELECT
        run_date, subject, readable, next_token, followed, page_no + 1 AS pages,
        sum(len(items)) OVER playlist AS items
    FROM walked
    WHERE endpoint = 'playlist'
    WINDOW playlist AS (PARTITION BY run_date, subject)
    QUALIFY page_no = max(page_no) OVER playlist
), answered AS (
    SELECT run_date, subject, count(*) AS pages FROM answers WHERE endpoint = 'playlist' GROUP BY ALL
)
SELECT
    run_date, subject AS playlist_id,
    coalesce(reached.pages, 0)::BIGINT AS pages_read, coalesce(items, 0)::BIGINT AS items_read,
    coalesce(answered.pages, 0) - pages_read AS pages_unreached,
    CASE
        WHEN pages_read = 0 THEN 'no_first_page'
        WHEN NOT readable THEN 'unreadable_page'
        WHEN next_token IS NULL THEN 'complete'
        WHEN list_contains(followed, next_token) THEN 'loop'
        ELSE 'missing_page'
    END AS ending
FROM (SELECT DISTINCT run_date, subject FROM attempts WHERE endpoint = 'playlist')
LEFT JOIN reached USING (run_date, subject)
LEFT JOIN answered USING (run_date, subject)
