-- Every campaign with its counters, zero when it has no messages.
WITH m AS (SELECT DISTINCT id, campaign_id, status FROM outbound_messages),
cnt AS (
  SELECT campaign_id, count(*) AS total,
         count(*) FILTER (WHERE status = 'pending') AS pending,
         count(*) FILTER (WHERE status = 'sending') AS sending,
         count(*) FILTER (WHERE status = 'sent') AS sent,
         count(*) FILTER (WHERE status = 'failed') AS failed
  FROM m GROUP BY campaign_id)
SELECT c.id, c.name, c.channel, c.status, c.scheduled_at, c.base_template, c.created_at,
       coalesce(total, 0) AS total, coalesce(pending, 0) AS pending, coalesce(sending, 0) AS sending,
       coalesce(sent, 0) AS sent, coalesce(failed, 0) AS failed
FROM campaigns c LEFT JOIN cnt ON cnt.campaign_id = c.id
