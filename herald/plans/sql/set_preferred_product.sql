-- Customers after the product changes; NULL clears the product.
WITH l AS (
  SELECT id, arg_max({'v': prefered_product}, seq) AS n
  FROM customer_patches WHERE op = 'set_product' AND id IN (SELECT id FROM customers) GROUP BY id)
SELECT c.id, c.phone, c.firstname, c.lastname, c.location,
       CASE WHEN l.id IS NULL THEN c.prefered_product ELSE l.n.v END AS prefered_product,
       c.created_at, l.id IS NOT NULL AS changed
FROM customers c LEFT JOIN l ON l.id = c.id
