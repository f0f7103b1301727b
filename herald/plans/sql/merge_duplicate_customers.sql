-- Customers with the phone number of an earlier one, and the messages that double up once they are merged.
WITH n AS (SELECT id, regexp_replace(phone, '[^0-9]', '', 'g') AS number FROM customers
           WHERE regexp_full_match(phone, '\+[0-9\s\-()]+') AND length(replace(replace(phone, ' ', ''), '-', '')) >= 8),
k AS (SELECT id, min(id) OVER (PARTITION BY number) AS kept_id FROM n WHERE number <> ''),
m AS (SELECT DISTINCT o.id, o.campaign_id, coalesce(k.kept_id, o.customer_id) AS customer_id, o.status
      FROM outbound_messages o LEFT JOIN k ON k.id = o.customer_id),
f AS (SELECT id, first_value(id) OVER (PARTITION BY campaign_id, customer_id ORDER BY status <> 'sent', id) AS kept_id FROM m)
SELECT 'customer' AS kind, id, kept_id FROM k WHERE id <> kept_id
UNION ALL SELECT 'message', id, kept_id FROM f WHERE id <> kept_id
