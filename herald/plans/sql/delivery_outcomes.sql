-- Messages per campaign and outcome under the three-attempt rule.
WITH m AS (SELECT DISTINCT id, campaign_id, status, retry_count FROM outbound_messages)
SELECT campaign_id,
       CASE WHEN status = 'sent' AND retry_count = 0 THEN 'sent_first_try'
            WHEN status = 'sent' AND retry_count > 0 THEN 'sent_after_retry'
            WHEN status = 'failed' AND retry_count < 3 THEN 'failed_retryable'
            WHEN status = 'failed' AND retry_count >= 3 THEN 'failed_permanent'
            WHEN status = 'pending' THEN 'pending'
            WHEN status = 'sending' THEN 'sending'
            ELSE 'other' END AS outcome,
       count(*) AS n
FROM m GROUP BY ALL
