-- Customers whose first or last name contains 'ka' in any case; first 100, newest first.
SELECT * FROM (
  SELECT *, row_number() OVER (ORDER BY created_at DESC, id DESC) AS position FROM customers
  WHERE firstname ILIKE '%ka%' OR lastname ILIKE '%ka%')
WHERE position <= 100
