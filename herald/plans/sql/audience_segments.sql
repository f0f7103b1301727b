-- Customers by location and preferred product, and how far messages reached them.
WITH m AS (SELECT DISTINCT id, customer_id, status FROM outbound_messages),
p AS (SELECT customer_id, count(*) AS messages, count(*) FILTER (WHERE status = 'sent') AS sent,
             count(*) FILTER (WHERE status = 'failed') AS failed FROM m GROUP BY 1)
SELECT regexp_replace(lower(coalesce(location, '')), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS location,
       regexp_replace(lower(coalesce(prefered_product, '')), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS prefered_product,
       count(*) AS customers, count(messages) AS contacted, count(*) FILTER (WHERE sent > 0) AS reached,
       CAST(coalesce(sum(messages), 0) AS BIGINT) AS messages, CAST(coalesce(sum(sent), 0) AS BIGINT) AS sent,
       CAST(coalesce(sum(failed), 0) AS BIGINT) AS failed
FROM customers LEFT JOIN p ON p.customer_id = customers.id GROUP BY 1, 2
