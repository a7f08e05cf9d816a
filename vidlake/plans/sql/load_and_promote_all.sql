-- uses: messages
SELECT
    entity, received_at::DATE AS run_date, count(*) AS message_count, count(*) AS table_rows,
    count(*) - count(id) AS null_id_rows, count(DISTINCT id) AS distinct_ids
FROM (SELECT *, j ->> (entity || '_id') AS id FROM messages)
GROUP BY ALL
