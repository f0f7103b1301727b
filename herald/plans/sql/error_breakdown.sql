-- Failed messages per campaign and exact error text.
WITH m AS (SELECT DISTINCT id, campaign_id, status, last_error FROM outbound_messages)
SELECT campaign_id, last_error, count(*) AS n FROM m WHERE status = 'failed' GROUP BY campaign_id, last_error
