-- Campaigns named in send requests move to sending from draft or scheduled.
WITH k AS (SELECT DISTINCT campaign_id FROM send_requests)
SELECT c.id, c.name, c.channel,
       CASE WHEN k.campaign_id IS NOT NULL AND c.status IN ('draft', 'scheduled') THEN 'sending' ELSE c.status END
         AS status,
       c.scheduled_at, c.base_template, c.created_at,
       k.campaign_id IS NOT NULL AND c.status IN ('draft', 'scheduled') AS changed
FROM campaigns c LEFT JOIN k ON k.campaign_id = c.id
