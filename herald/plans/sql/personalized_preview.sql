-- Preview requests rendered with the override unless it is NULL or '', with error codes.
WITH j AS (
  SELECT r.request_id, r.customer_id AS requested_customer, r.override_template, k.id AS campaign_found,
         k.base_template, c.id AS cid, c.firstname, c.lastname, c.phone, c.location, c.prefered_product,
         CASE WHEN r.customer_id IS NULL OR r.customer_id = 0 THEN 'MISSING_CUSTOMER_ID'
              WHEN k.id IS NULL THEN 'CAMPAIGN_NOT_FOUND'
              WHEN c.id IS NULL THEN 'CUSTOMER_NOT_FOUND' END AS error_code,
         CASE WHEN r.override_template IS NOT NULL AND r.override_template <> '' THEN r.override_template
              ELSE k.base_template END AS tpl
  FROM preview_requests r
  LEFT JOIN campaigns k ON k.id = r.campaign_id
  LEFT JOIN customers c ON c.id = r.customer_id)
SELECT request_id, error_code,
       CASE WHEN error_code IS NULL THEN tpl END AS used_template,
       CASE WHEN error_code IS NULL THEN
         replace(replace(replace(replace(replace(tpl, '{first_name}', firstname), '{last_name}', lastname),
           '{phone}', phone), '{location}', coalesce(location, '')), '{prefered_product}', coalesce(prefered_product, ''))
       END AS rendered_message,
       CASE WHEN error_code IS NULL THEN cid END AS customer_id,
       CASE WHEN error_code IS NULL THEN firstname END AS first_name,
       CASE WHEN error_code IS NULL THEN lastname END AS last_name,
       CASE WHEN error_code IS NULL THEN phone END AS phone,
       CASE WHEN error_code IS NULL THEN location END AS location,
       CASE WHEN error_code IS NULL THEN prefered_product END AS prefered_product
FROM j
