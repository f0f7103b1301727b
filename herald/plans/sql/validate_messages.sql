-- Rules broken by each distinct message, in rule order.
SELECT id, list_filter([
  CASE WHEN campaign_id IS NULL THEN 'campaign_id_required' END,
  CASE WHEN customer_id IS NULL THEN 'customer_id_required' END,
  CASE WHEN status IS NULL THEN 'status_required' END,
  CASE WHEN rendered_content IS NULL THEN 'rendered_content_required' END,
  CASE WHEN retry_count IS NULL THEN 'retry_count_required' END,
  CASE WHEN created_at IS NULL THEN 'created_at_required' END,
  CASE WHEN updated_at IS NULL THEN 'updated_at_required' END,
  CASE WHEN status IS NOT NULL AND status NOT IN ('pending', 'sending', 'sent', 'failed') THEN 'status_invalid' END,
  CASE WHEN retry_count < 0 THEN 'retry_count_negative' END,
  CASE WHEN length(provider_message_id) > 255 THEN 'provider_message_id_too_long' END
], lambda x: x IS NOT NULL) AS violations
FROM (SELECT DISTINCT * FROM outbound_messages)
