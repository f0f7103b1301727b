-- Pending messages whose customer's phone breaks the phone rule.
WITH m AS (SELECT DISTINCT id, campaign_id, customer_id FROM outbound_messages WHERE status = 'pending')
SELECT m.id, m.campaign_id, m.customer_id, c.phone
FROM m JOIN customers c ON c.id = m.customer_id
WHERE NOT (regexp_full_match(c.phone, '\+[0-9\s\-()]+') AND length(replace(replace(c.phone, ' ', ''), '-', '')) >= 8)
