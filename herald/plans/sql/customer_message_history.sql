-- Per customer totals, outcomes, distinct campaigns and latest send time.
WITH m AS (SELECT DISTINCT id, customer_id, campaign_id, status, sent_at FROM outbound_messages)
SELECT customer_id, count(*) AS total,
       count(*) FILTER (WHERE status = 'sent') AS sent,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       count(DISTINCT campaign_id) AS campaigns, max(sent_at) AS last_sent_at
FROM m GROUP BY customer_id
