-- Per campaign: messages, attempted, delivered, stored as sent, attempts and failed attempts.
WITH a AS (SELECT DISTINCT outbound_message_id, attempt_seq, ok FROM delivery_attempts),
p AS (SELECT outbound_message_id AS id, count(*) AS attempts,
             count(*) FILTER (WHERE NOT coalesce(ok, false)) AS failed_attempts,
             bool_or(coalesce(ok, false)) AS delivered
      FROM a GROUP BY 1),
m AS (SELECT DISTINCT id, campaign_id, status FROM outbound_messages)
SELECT campaign_id, count(*) AS messages, count(*) FILTER (WHERE p.attempts IS NOT NULL) AS attempted,
       count(*) FILTER (WHERE coalesce(p.delivered, false)) AS delivered,
       count(*) FILTER (WHERE status = 'sent') AS stored_sent,
       CAST(coalesce(sum(p.attempts), 0) AS BIGINT) AS attempts,
       CAST(coalesce(sum(p.failed_attempts), 0) AS BIGINT) AS failed_attempts
FROM m LEFT JOIN p USING (id) GROUP BY campaign_id
