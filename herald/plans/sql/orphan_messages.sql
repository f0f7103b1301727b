-- Messages whose campaign or customer is missing, one row per broken reference.
WITH m AS (SELECT DISTINCT id, campaign_id, customer_id FROM outbound_messages)
SELECT id, 'missing_campaign' AS rule, campaign_id, customer_id FROM m
WHERE campaign_id IS NULL OR campaign_id NOT IN (SELECT id FROM campaigns)
UNION ALL
SELECT id, 'missing_customer', campaign_id, customer_id FROM m
WHERE customer_id IS NULL OR customer_id NOT IN (SELECT id FROM customers)
