-- Failed messages under 3 retries, idle for more than five minutes before 2024-02-01, oldest first.
WITH m AS (SELECT DISTINCT * FROM outbound_messages
           WHERE status = 'failed' AND retry_count < 3
             AND (updated_at IS NULL OR updated_at < TIMESTAMP '2024-02-01 00:00:00' - INTERVAL 5 MINUTE))
SELECT *, row_number() OVER (ORDER BY updated_at ASC NULLS LAST, id) AS position FROM m
