-- The message table after folding in the ordered status-update log, unguarded.
WITH u AS (SELECT DISTINCT * FROM status_updates),
m AS (SELECT DISTINCT * FROM outbound_messages),
ch AS (
  SELECT outbound_message_id AS id,
         arg_max({'st': status, 'e': last_error, 'p': provider_message_id, 'u': updated_at}, seq) AS l,
         count(*) FILTER (WHERE status = 'failed') AS f,
         arg_max(updated_at, seq) FILTER (WHERE status = 'sent') AS sa,
         arg_max(updated_at, seq) FILTER (WHERE status = 'failed') AS fa
  FROM u GROUP BY 1)
SELECT m.id, m.campaign_id, m.customer_id,
       CASE WHEN ch.id IS NULL THEN m.status ELSE ch.l.st END AS status,
       m.rendered_content,
       CASE WHEN ch.id IS NULL THEN m.last_error ELSE ch.l.e END AS last_error,
       CAST(m.retry_count + coalesce(ch.f, 0) AS INTEGER) AS retry_count,
       CASE WHEN ch.id IS NULL THEN m.provider_message_id ELSE ch.l.p END AS provider_message_id,
       coalesce(ch.sa, m.sent_at) AS sent_at, coalesce(ch.fa, m.failed_at) AS failed_at, m.created_at,
       CASE WHEN ch.id IS NULL THEN m.updated_at ELSE ch.l.u END AS updated_at
FROM m LEFT JOIN ch ON ch.id = m.id
