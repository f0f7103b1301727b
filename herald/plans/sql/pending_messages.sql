-- Pending messages ranked within their campaign, oldest first (no limit).
WITH m AS (SELECT DISTINCT * FROM outbound_messages WHERE status = 'pending')
SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY created_at, id) AS rank FROM m
