-- Campaigns created before September 2023, their messages, and the send jobs of either.
WITH c AS (SELECT id FROM campaigns WHERE created_at < TIMESTAMP '2023-09-01'),
m AS (SELECT DISTINCT id FROM outbound_messages WHERE campaign_id IN (SELECT id FROM c))
SELECT 'campaign' AS kind, id FROM c
UNION ALL SELECT 'message', id FROM m
UNION ALL SELECT 'send_job', id FROM send_jobs
WHERE campaign_id IN (SELECT id FROM c) OR outbound_message_id IN (SELECT id FROM m)
