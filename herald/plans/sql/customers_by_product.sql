-- Customers preferring exactly 'Ir Tea'; first 100, newest first.
SELECT * FROM (
  SELECT *, row_number() OVER (ORDER BY created_at DESC, id DESC) AS position FROM customers
  WHERE prefered_product = 'Ir Tea')
WHERE position <= 100
