-- Customers after replaying the change log in order; deleted customers are gone.
WITH k AS (SELECT * FROM customer_patches
           WHERE op IN ('patch', 'set_product', 'delete') AND id IN (SELECT id FROM customers)),
l AS (
  SELECT id,
         bool_or(op = 'delete') AS deleted,
         arg_max(phone, seq) FILTER (WHERE op = 'patch' AND phone IS NOT NULL) AS phone,
         arg_max(firstname, seq) FILTER (WHERE op = 'patch' AND firstname IS NOT NULL) AS firstname,
         arg_max(lastname, seq) FILTER (WHERE op = 'patch' AND lastname IS NOT NULL) AS lastname,
         arg_max(location, seq) FILTER (WHERE op = 'patch' AND location IS NOT NULL) AS location,
         arg_max({'v': prefered_product}, seq)
           FILTER (WHERE (op = 'patch' AND prefered_product IS NOT NULL) OR op = 'set_product') AS product
  FROM k GROUP BY id)
SELECT c.id, coalesce(l.phone, c.phone) AS phone, coalesce(l.firstname, c.firstname) AS firstname,
       coalesce(l.lastname, c.lastname) AS lastname, coalesce(l.location, c.location) AS location,
       CASE WHEN l.product IS NULL THEN c.prefered_product ELSE l.product.v END AS prefered_product, c.created_at
FROM customers c LEFT JOIN l ON l.id = c.id
WHERE NOT coalesce(l.deleted, false)
