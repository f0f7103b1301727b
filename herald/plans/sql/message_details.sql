-- Each distinct message with its customer's and campaign's fields.
WITH m AS (SELECT DISTINCT * FROM outbound_messages)
SELECT m.*, c.phone AS customer_phone, c.firstname AS customer_firstname, c.lastname AS customer_lastname,
       c.location AS customer_location, c.prefered_product AS customer_prefered_product,
       k.base_template AS campaign_base_template, k.channel AS campaign_channel
FROM m JOIN customers c ON c.id = m.customer_id JOIN campaigns k ON k.id = m.campaign_id
