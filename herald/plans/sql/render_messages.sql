-- Each message rendered from its campaign's template, five replace passes in order.
WITH m AS (SELECT DISTINCT id, campaign_id, customer_id FROM outbound_messages)
SELECT m.id, m.campaign_id, m.customer_id,
       replace(replace(replace(replace(replace(k.base_template,
         '{first_name}', c.firstname), '{last_name}', c.lastname), '{phone}', c.phone),
         '{location}', coalesce(c.location, '')), '{prefered_product}', coalesce(c.prefered_product, ''))
         AS rendered_message
FROM m JOIN customers c ON c.id = m.customer_id JOIN campaigns k ON k.id = m.campaign_id
