-- Customers whose location contains 'bay' in any case; first 100, newest first.
SELECT * FROM (
  SELECT *, row_number() OVER (ORDER BY created_at DESC, id DESC) AS position FROM customers
  WHERE location ILIKE '%bay%')
WHERE position <= 100
