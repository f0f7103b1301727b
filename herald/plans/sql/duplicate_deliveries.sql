-- Messages with two or more successful attempts.
WITH ok AS (SELECT DISTINCT outbound_message_id, attempt_seq, attempted_at FROM delivery_attempts WHERE ok)
SELECT outbound_message_id, count(*) AS deliveries, min(attempted_at) AS first_delivered_at,
       max(attempted_at) AS last_delivered_at
FROM ok GROUP BY 1 HAVING count(*) >= 2
