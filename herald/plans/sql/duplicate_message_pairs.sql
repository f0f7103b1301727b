-- (campaign, customer) pairs holding two or more distinct messages.
WITH m AS (SELECT DISTINCT id, campaign_id, customer_id FROM outbound_messages)
SELECT campaign_id, customer_id, count(*) AS n, min(id) AS kept_id, list_sort(list(id))[2:] AS dropped_ids
FROM m GROUP BY campaign_id, customer_id HAVING count(*) >= 2
