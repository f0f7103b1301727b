-- Message ids named by delivery attempts, found or not.
WITH k AS (SELECT DISTINCT outbound_message_id FROM delivery_attempts),
m AS (SELECT DISTINCT * FROM outbound_messages)
SELECT k.outbound_message_id, m.id IS NOT NULL AS found, m.campaign_id, m.customer_id, m.status,
       m.rendered_content, m.last_error, m.retry_count, m.provider_message_id, m.sent_at, m.failed_at,
       m.created_at, m.updated_at
FROM k LEFT JOIN m ON m.id = k.outbound_message_id
