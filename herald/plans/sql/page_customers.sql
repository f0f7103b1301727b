-- First 100 customers, newest first, with their overall position.
SELECT * FROM (
  SELECT *, row_number() OVER (ORDER BY created_at DESC, id DESC) AS position FROM customers)
WHERE position <= 100
