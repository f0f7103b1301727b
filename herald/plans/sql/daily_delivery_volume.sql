-- Sent and failed messages per day and channel.
WITH m AS (SELECT DISTINCT id, campaign_id, status, sent_at, failed_at FROM outbound_messages),
e AS (
  SELECT c.channel, CAST(m.sent_at AS DATE) AS day, 1 AS s, 0 AS f FROM m JOIN campaigns c ON c.id = m.campaign_id
  WHERE m.status = 'sent' AND m.sent_at IS NOT NULL
  UNION ALL
  SELECT c.channel, CAST(m.failed_at AS DATE) AS day, 0, 1 FROM m JOIN campaigns c ON c.id = m.campaign_id
  WHERE m.status = 'failed' AND m.failed_at IS NOT NULL)
SELECT day, channel, CAST(sum(s) AS BIGINT) AS sent, CAST(sum(f) AS BIGINT) AS failed FROM e GROUP BY day, channel
