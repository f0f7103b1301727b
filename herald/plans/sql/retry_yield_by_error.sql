-- Failures by error text, with how many were tried again and how many of those succeeded next.
WITH a AS (SELECT DISTINCT outbound_message_id, attempt_seq, coalesce(ok, false) AS ok, error FROM delivery_attempts),
n AS (SELECT *, lead(ok) OVER (PARTITION BY outbound_message_id ORDER BY attempt_seq) AS next_ok FROM a)
SELECT error, count(*) AS failures, count(next_ok) AS retried, count(*) FILTER (WHERE next_ok) AS recovered
FROM n WHERE NOT ok GROUP BY error
