-- Template fields of every customer.
SELECT id, firstname AS first_name, lastname AS last_name, phone, location, prefered_product FROM customers
