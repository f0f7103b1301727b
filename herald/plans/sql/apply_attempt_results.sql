-- The message table after recording the taken attempts of the retry rule.
WITH a AS (SELECT DISTINCT * FROM delivery_attempts),
m AS (SELECT DISTINCT * FROM outbound_messages),
j AS (
  SELECT a.*, coalesce(a.ok, false) AS okk, m.status AS ms, m.retry_count AS r,
         row_number() OVER (PARTITION BY a.outbound_message_id ORDER BY a.attempt_seq) AS rn
  FROM a JOIN m ON m.id = a.outbound_message_id),
s AS (
  SELECT *, coalesce(bool_or(okk) OVER (PARTITION BY outbound_message_id ORDER BY attempt_seq
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS prior_ok
  FROM j),
t AS (SELECT * FROM s WHERE ms <> 'sent' AND rn <= greatest(1, 3 - r) AND NOT prior_ok),
ch AS (
  SELECT outbound_message_id AS id,
         arg_max({'st': CASE WHEN okk THEN 'sent' ELSE 'failed' END,
                  'e': CASE WHEN okk THEN NULL ELSE error END,
                  'p': CASE WHEN okk THEN provider_message_id END,
                  'u': attempted_at}, attempt_seq) AS l,
         count(*) FILTER (WHERE NOT okk) AS f,
         arg_max(attempted_at, attempt_seq) FILTER (WHERE okk) AS sa,
         arg_max(attempted_at, attempt_seq) FILTER (WHERE NOT okk) AS fa
  FROM t GROUP BY 1)
SELECT m.id, m.campaign_id, m.customer_id,
       CASE WHEN ch.id IS NULL THEN m.status ELSE ch.l.st END AS status,
       m.rendered_content,
       CASE WHEN ch.id IS NULL THEN m.last_error ELSE ch.l.e END AS last_error,
       CAST(m.retry_count + coalesce(ch.f, 0) AS INTEGER) AS retry_count,
       CASE WHEN ch.id IS NULL THEN m.provider_message_id ELSE ch.l.p END AS provider_message_id,
       coalesce(ch.sa, m.sent_at) AS sent_at, coalesce(ch.fa, m.failed_at) AS failed_at, m.created_at,
       CASE WHEN ch.id IS NULL THEN m.updated_at ELSE ch.l.u END AS updated_at
FROM m LEFT JOIN ch ON ch.id = m.id
