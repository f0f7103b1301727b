-- Counters per campaign id present in the message table.
WITH m AS (SELECT DISTINCT id, campaign_id, status FROM outbound_messages)
SELECT campaign_id, count(*) AS total,
       count(*) FILTER (WHERE status = 'pending') AS pending,
       count(*) FILTER (WHERE status = 'sending') AS sending,
       count(*) FILTER (WHERE status = 'sent') AS sent,
       count(*) FILTER (WHERE status = 'failed') AS failed
FROM m GROUP BY campaign_id
