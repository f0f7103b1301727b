-- New messages of campaign 3 for customers with a location and a preferred product who have none of it yet.
SELECT (SELECT max(id) FROM outbound_messages) + row_number() OVER (ORDER BY id) AS id, CAST(3 AS BIGINT) AS campaign_id, id AS customer_id,
       'pending' AS status, 'Test message for ' || firstname || ' ' || lastname AS rendered_content, NULL AS last_error,
       CAST(0 AS INTEGER) AS retry_count, NULL AS provider_message_id, NULL AS sent_at, NULL AS failed_at,
       TIMESTAMP '2024-02-01' AS created_at, TIMESTAMP '2024-02-01' AS updated_at
FROM customers
WHERE location IS NOT NULL AND prefered_product IS NOT NULL AND EXISTS (FROM campaigns WHERE campaigns.id = 3)
  AND id NOT IN (SELECT customer_id FROM outbound_messages WHERE campaign_id = 3)
