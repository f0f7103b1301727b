-- The three-attempt retry rule over the attempt log: a label and the state after every attempt.
WITH a AS (SELECT DISTINCT * FROM delivery_attempts),
m AS (SELECT DISTINCT id, status, retry_count FROM outbound_messages),
j AS (
  SELECT a.outbound_message_id, a.attempt_seq, coalesce(a.ok, false) AS ok, m.status AS ms, m.retry_count AS r,
         row_number() OVER (PARTITION BY a.outbound_message_id ORDER BY a.attempt_seq) AS rn
  FROM a JOIN m ON m.id = a.outbound_message_id),
s AS (
  SELECT *, coalesce(bool_or(ok) OVER (PARTITION BY outbound_message_id ORDER BY attempt_seq
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS prior_ok
  FROM j),
t AS (SELECT *, ms <> 'sent' AND rn <= greatest(1, 3 - r) AND NOT prior_ok AS taken FROM s),
c AS (
  SELECT *, r + sum(CASE WHEN taken AND NOT ok THEN 1 ELSE 0 END)
               OVER (PARTITION BY outbound_message_id ORDER BY attempt_seq ROWS UNBOUNDED PRECEDING) AS cnt
  FROM t),
fin AS (
  SELECT outbound_message_id,
         arg_max({'s': CASE WHEN ok THEN 'sent' ELSE 'failed' END, 'c': cnt}, attempt_seq) FILTER (WHERE taken) AS lt,
         any_value(ms) AS ms, any_value(r) AS r
  FROM c GROUP BY 1)
SELECT c.outbound_message_id, c.attempt_seq,
       CASE WHEN NOT taken THEN 'ignored' WHEN ok THEN 'delivered' WHEN cnt < 3 THEN 'retry' ELSE 'exhausted' END
         AS label,
       CASE WHEN taken THEN (CASE WHEN ok THEN 'sent' ELSE 'failed' END) ELSE coalesce(fin.lt.s, fin.ms) END
         AS status_after,
       CAST(CASE WHEN taken THEN cnt ELSE coalesce(fin.lt.c, fin.r) END AS INTEGER) AS retry_count_after
FROM c JOIN fin USING (outbound_message_id)
