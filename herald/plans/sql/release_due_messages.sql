-- Pending messages of due campaigns, ranked oldest first within the campaign, with payloads.
WITH due AS (SELECT id FROM campaigns WHERE status = 'scheduled' AND scheduled_at <= TIMESTAMP '2024-02-01 00:00:00'),
m AS (SELECT DISTINCT id, campaign_id, created_at FROM outbound_messages
      WHERE status = 'pending' AND campaign_id IN (SELECT id FROM due))
SELECT id AS outbound_message_id, campaign_id,
       row_number() OVER (PARTITION BY campaign_id ORDER BY created_at, id) AS position,
       '{"outbound_message_id":' || id || '}' AS value
FROM m
