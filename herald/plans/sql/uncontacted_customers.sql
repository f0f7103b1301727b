-- Customers that no message names.
SELECT * FROM customers WHERE id NOT IN (SELECT customer_id FROM outbound_messages WHERE customer_id IS NOT NULL)
