-- Customers holding each phone named in the change log.
WITH k AS (SELECT DISTINCT phone FROM customer_patches WHERE phone IS NOT NULL)
SELECT k.phone, c.id, c.firstname, c.lastname, c.location, c.prefered_product, c.created_at
FROM k LEFT JOIN customers c ON c.phone = k.phone
