-- All customer rows.
SELECT count(*) AS n FROM customers
