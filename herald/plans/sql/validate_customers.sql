-- Rules broken by each customer row, in rule order.
SELECT id, list_filter([
  CASE WHEN phone IS NULL THEN 'phone_required' END,
  CASE WHEN firstname IS NULL THEN 'firstname_required' END,
  CASE WHEN lastname IS NULL THEN 'lastname_required' END,
  CASE WHEN created_at IS NULL THEN 'created_at_required' END,
  CASE WHEN length(phone) > 255 THEN 'phone_too_long' END,
  CASE WHEN length(firstname) > 255 THEN 'firstname_too_long' END,
  CASE WHEN length(lastname) > 255 THEN 'lastname_too_long' END,
  CASE WHEN length(location) > 255 THEN 'location_too_long' END,
  CASE WHEN length(prefered_product) > 255 THEN 'prefered_product_too_long' END,
  CASE WHEN phone IS NOT NULL AND NOT (regexp_full_match(phone, '\+[0-9\s\-()]+')
       AND length(replace(replace(phone, ' ', ''), '-', '')) >= 8) THEN 'phone_format' END
], lambda x: x IS NOT NULL) AS violations
FROM customers
