-- Kept when valid and the smallest valid id holding its phone.
WITH v AS (
  SELECT id, phone,
         phone IS NOT NULL AND firstname IS NOT NULL AND lastname IS NOT NULL AND created_at IS NOT NULL
         AND coalesce(length(phone) <= 255, true) AND coalesce(length(firstname) <= 255, true)
         AND coalesce(length(lastname) <= 255, true) AND coalesce(length(location) <= 255, true)
         AND coalesce(length(prefered_product) <= 255, true)
         AND regexp_full_match(phone, '\+[0-9\s\-()]+')
         AND length(replace(replace(phone, ' ', ''), '-', '')) >= 8 AS valid
  FROM customers),
o AS (SELECT phone, min(id) AS owner FROM v WHERE valid GROUP BY phone)
SELECT id, valid AND id = owner AS kept,
       CASE WHEN NOT valid THEN 'invalid' WHEN id <> owner THEN 'duplicate_phone' END AS reason
FROM v LEFT JOIN o USING (phone)
