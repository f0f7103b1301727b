-- Campaign ids named by preview requests, found or not.
WITH k AS (SELECT DISTINCT campaign_id FROM preview_requests WHERE campaign_id IS NOT NULL)
SELECT k.campaign_id, c.id IS NOT NULL AS found, c.name, c.channel, c.status, c.scheduled_at, c.base_template,
       c.created_at
FROM k LEFT JOIN campaigns c ON c.id = k.campaign_id
