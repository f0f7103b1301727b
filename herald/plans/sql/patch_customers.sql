-- Customers after the partial patches (NULL keeps), with the rules the result breaks.
WITH p AS (SELECT * FROM customer_patches WHERE op = 'patch' AND id IN (SELECT id FROM customers)),
l AS (
  SELECT id,
         arg_max(phone, seq) FILTER (WHERE phone IS NOT NULL) AS phone,
         arg_max(firstname, seq) FILTER (WHERE firstname IS NOT NULL) AS firstname,
         arg_max(lastname, seq) FILTER (WHERE lastname IS NOT NULL) AS lastname,
         arg_max(location, seq) FILTER (WHERE location IS NOT NULL) AS location,
         arg_max(prefered_product, seq) FILTER (WHERE prefered_product IS NOT NULL) AS prefered_product
  FROM p GROUP BY id),
r AS (
  SELECT c.id, coalesce(l.phone, c.phone) AS phone, coalesce(l.firstname, c.firstname) AS firstname,
         coalesce(l.lastname, c.lastname) AS lastname, coalesce(l.location, c.location) AS location,
         coalesce(l.prefered_product, c.prefered_product) AS prefered_product, c.created_at,
         l.id IS NOT NULL AS changed
  FROM customers c LEFT JOIN l ON l.id = c.id),
h AS (SELECT phone, count(*) AS n FROM r GROUP BY phone)
SELECT r.*, list_filter([
  CASE WHEN NOT (regexp_full_match(r.phone, '\+[0-9\s\-()]+')
                 AND length(replace(replace(r.phone, ' ', ''), '-', '')) >= 8) THEN 'phone_format' END,
  CASE WHEN length(r.phone) > 255 OR length(r.firstname) > 255 OR length(r.lastname) > 255
            OR coalesce(length(r.location) > 255, false) OR coalesce(length(r.prefered_product) > 255, false)
       THEN 'too_long' END,
  CASE WHEN h.n > 1 THEN 'phone_duplicate' END], lambda x: x IS NOT NULL) AS violations
FROM r JOIN h ON h.phone = r.phone
