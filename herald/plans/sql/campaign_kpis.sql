-- Dashboard ratios: floor(a / b * 100 + 0.5) in doubles, 0 when b is 0.
WITH m AS (SELECT DISTINCT id, campaign_id, status FROM outbound_messages),
cnt AS (
  SELECT campaign_id, count(*) AS total,
         count(*) FILTER (WHERE status = 'sent') AS sent,
         count(*) FILTER (WHERE status = 'failed') AS failed
  FROM m GROUP BY campaign_id),
d AS (
  SELECT c.id, coalesce(total, 0) AS total, coalesce(sent, 0) AS sent, coalesce(failed, 0) AS failed
  FROM campaigns c LEFT JOIN cnt ON cnt.campaign_id = c.id)
SELECT id, total, sent, failed,
       CASE WHEN total = 0 THEN 0 ELSE CAST(floor(CAST(sent AS DOUBLE) / total * 100 + 0.5) AS BIGINT) END AS progress,
       CASE WHEN sent = 0 THEN 0 ELSE CAST(floor(CAST(sent AS DOUBLE) / sent * 100 + 0.5) AS BIGINT) END AS delivery_rate,
       CASE WHEN sent = 0 THEN 0 ELSE CAST(floor(CAST(failed AS DOUBLE) / sent * 100 + 0.5) AS BIGINT) END AS failure_rate,
       total - sent AS not_yet_sent
FROM d
