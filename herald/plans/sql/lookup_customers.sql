-- Customer ids named by preview requests, found or not.
WITH k AS (SELECT DISTINCT customer_id FROM preview_requests WHERE customer_id IS NOT NULL)
SELECT k.customer_id, c.id IS NOT NULL AS found, c.phone, c.firstname, c.lastname, c.location, c.prefered_product,
       c.created_at
FROM k LEFT JOIN customers c ON c.id = k.customer_id
