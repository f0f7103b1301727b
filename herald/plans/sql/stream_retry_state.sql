-- Final retry state per message with at least one taken attempt, under the three-attempt rule.
WITH a AS (SELECT DISTINCT * FROM delivery_attempts),
m AS (SELECT DISTINCT id, status, retry_count FROM outbound_messages),
j AS (
  SELECT a.outbound_message_id, a.attempt_seq, coalesce(a.ok, false) AS ok, m.retry_count AS r,
         row_number() OVER (PARTITION BY a.outbound_message_id ORDER BY a.attempt_seq) AS rn
  FROM a JOIN m ON m.id = a.outbound_message_id WHERE m.status <> 'sent'),
s AS (
  SELECT *, coalesce(bool_or(ok) OVER (PARTITION BY outbound_message_id ORDER BY attempt_seq
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS prior_ok
  FROM j),
t AS (SELECT * FROM s WHERE rn <= greatest(1, 3 - r) AND NOT prior_ok),
f AS (
  SELECT outbound_message_id, bool_or(ok) AS delivered, any_value(r) + count(*) FILTER (WHERE NOT ok) AS cnt,
         max(attempt_seq) AS last_seq
  FROM t GROUP BY 1)
SELECT outbound_message_id, CASE WHEN delivered THEN 'sent' ELSE 'failed' END AS status,
       CAST(cnt AS INTEGER) AS retry_count, last_seq AS last_attempt_seq,
       NOT delivered AND cnt < 3 AS should_retry
FROM f
