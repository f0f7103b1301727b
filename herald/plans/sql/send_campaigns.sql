-- Send requests in request order at 2024-02-01: the first accepted immediate send of a campaign moves it to
-- sending and later requests for it are refused; new pairs go to the earliest accepted request naming them.
WITH e AS (SELECT request_id, unnest(customer_ids) AS cid FROM send_requests),
u AS (SELECT request_id, bool_or(c.id IS NULL) AS unknown FROM e LEFT JOIN customers c ON c.id = e.cid GROUP BY 1),
r AS (
  SELECT s.request_id, s.campaign_id, s.customer_ids,
         s.customer_ids IS NULL OR len(s.customer_ids) = 0 AS empty,
         k.id IS NOT NULL AS found, k.status AS st, k.scheduled_at,
         coalesce(u.unknown, false) AS unknown,
         k.scheduled_at IS NULL OR k.scheduled_at <= TIMESTAMP '2024-02-01 00:00:00' AS immediate
  FROM send_requests s LEFT JOIN campaigns k ON k.id = s.campaign_id LEFT JOIN u ON u.request_id = s.request_id),
f AS (
  SELECT campaign_id, min(request_id) AS first_immediate FROM r
  WHERE NOT empty AND found AND st IN ('draft', 'scheduled') AND NOT unknown AND immediate GROUP BY 1),
j AS (
  SELECT r.*,
         CASE WHEN empty THEN 'EMPTY_CUSTOMER_IDS'
              WHEN NOT found THEN 'CAMPAIGN_NOT_FOUND'
              WHEN st NOT IN ('draft', 'scheduled') OR r.request_id > coalesce(f.first_immediate, r.request_id)
                THEN 'INVALID_CAMPAIGN_STATUS'
              WHEN unknown THEN 'CAMPAIGN_SEND_FAILED' END AS error_code
  FROM r LEFT JOIN f ON f.campaign_id = r.campaign_id),
p AS (SELECT request_id, campaign_id, unnest(customer_ids) AS cid FROM j WHERE error_code IS NULL),
firsts AS (SELECT campaign_id, cid, min(request_id) AS rid FROM p GROUP BY 1, 2),
fresh AS (
  SELECT * FROM firsts x
  WHERE NOT EXISTS (SELECT 1 FROM outbound_messages m WHERE m.campaign_id = x.campaign_id AND m.customer_id = x.cid)),
q AS (SELECT rid AS request_id, count(*) AS n FROM fresh GROUP BY 1)
SELECT j.request_id, j.campaign_id, j.error_code,
       CASE WHEN j.error_code IS NULL THEN coalesce(q.n, 0) ELSE 0 END AS messages_queued,
       CASE WHEN j.error_code IS NOT NULL THEN NULL WHEN j.immediate THEN 'sending' ELSE j.st END AS status
FROM j LEFT JOIN q ON q.request_id = j.request_id
