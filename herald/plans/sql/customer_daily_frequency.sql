-- Customers sent more than one message on one day.
WITH m AS (SELECT DISTINCT id, customer_id, status, sent_at FROM outbound_messages
           WHERE status = 'sent' AND sent_at IS NOT NULL)
SELECT customer_id, CAST(sent_at AS DATE) AS day, count(*) AS n FROM m GROUP BY 1, 2 HAVING count(*) > 1
