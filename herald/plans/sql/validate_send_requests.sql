-- The first guard each send request fails against the current tables.
WITH e AS (SELECT request_id, unnest(customer_ids) AS cid FROM send_requests),
u AS (SELECT request_id, bool_or(c.id IS NULL) AS unknown FROM e LEFT JOIN customers c ON c.id = e.cid GROUP BY 1)
SELECT r.request_id,
       CASE WHEN r.customer_ids IS NULL OR len(r.customer_ids) = 0 THEN 'EMPTY_CUSTOMER_IDS'
            WHEN k.id IS NULL THEN 'CAMPAIGN_NOT_FOUND'
            WHEN k.status NOT IN ('draft', 'scheduled') THEN 'INVALID_CAMPAIGN_STATUS'
            WHEN coalesce(u.unknown, false) THEN 'CAMPAIGN_SEND_FAILED' END AS error_code
FROM send_requests r LEFT JOIN campaigns k ON k.id = r.campaign_id LEFT JOIN u ON u.request_id = r.request_id
