-- Customers named by delete changes, their messages and those messages' send jobs.
WITH d AS (SELECT DISTINCT id FROM customer_patches WHERE op = 'delete' AND id IN (SELECT id FROM customers)),
m AS (SELECT DISTINCT id FROM outbound_messages WHERE customer_id IN (SELECT id FROM d))
SELECT 'customer' AS kind, id FROM d
UNION ALL SELECT 'message', id FROM m
UNION ALL SELECT 'send_job', id FROM send_jobs WHERE outbound_message_id IN (SELECT id FROM m)
