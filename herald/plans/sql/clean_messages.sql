-- Distinct messages labelled orphan, invalid or duplicate_pair; kept otherwise.
WITH m AS (SELECT DISTINCT * FROM outbound_messages),
s AS (
  SELECT id, campaign_id, customer_id,
         CASE WHEN campaign_id IS NULL OR customer_id IS NULL
                   OR campaign_id NOT IN (SELECT id FROM campaigns)
                   OR customer_id NOT IN (SELECT id FROM customers) THEN 'orphan'
              WHEN status IS NULL OR rendered_content IS NULL OR retry_count IS NULL OR created_at IS NULL
                   OR updated_at IS NULL OR status NOT IN ('pending', 'sending', 'sent', 'failed')
                   OR retry_count < 0 OR length(provider_message_id) > 255 THEN 'invalid' END AS stage
  FROM m),
f AS (SELECT campaign_id, customer_id, min(id) AS first_id FROM s WHERE stage IS NULL GROUP BY ALL)
SELECT id, coalesce(stage, CASE WHEN id <> first_id THEN 'duplicate_pair' END) IS NULL AS kept,
       coalesce(stage, CASE WHEN id <> first_id THEN 'duplicate_pair' END) AS reason
FROM s LEFT JOIN f USING (campaign_id, customer_id)
