-- uses: answers
WITH RECURSIVE walk AS (
    SELECT *, 0 AS page_no, []::VARCHAR[] AS followed FROM answers WHERE detail IS NULL
    UNION ALL
    SELECT page.*, walk.page_no + 1, list_append(walk.followed, page.detail)
    FROM walk
    JOIN answers AS page
        ON page.endpoint = walk.endpoint AND page.run_date = walk.run_date
        AND page.channel_id IS NOT DISTINCT FROM walk.channel_id
        AND page.subject = walk.subject AND page.detail = walk.next_token
    WHERE NOT list_contains(walk.followed, page.detail)
)
SELECT * FROM walk
