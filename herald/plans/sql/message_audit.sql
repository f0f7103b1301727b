-- Messages of campaign 3 with a short error summary and a sent flag.
WITH m AS (SELECT DISTINCT id, customer_id, status, retry_count, last_error, sent_at FROM outbound_messages
           WHERE campaign_id = 3)
SELECT id, customer_id, status, retry_count,
       CASE WHEN last_error IS NULL THEN 'No error' ELSE left(last_error, 40) || '...' END AS error_summary,
       CASE WHEN sent_at IS NOT NULL THEN 'Yes' ELSE 'No' END AS sent,
       row_number() OVER (ORDER BY customer_id, id) AS position
FROM m
