-- Send jobs whose message or campaign is missing.
SELECT id, 'missing_message' AS rule, outbound_message_id, campaign_id FROM send_jobs
WHERE outbound_message_id IS NULL OR outbound_message_id NOT IN (SELECT id FROM outbound_messages)
UNION ALL
SELECT id, 'missing_campaign', outbound_message_id, campaign_id FROM send_jobs
WHERE campaign_id IS NULL OR campaign_id NOT IN (SELECT id FROM campaigns)
