-- Rules broken by each campaign row, in rule order.
SELECT id, list_filter([
  CASE WHEN name IS NULL THEN 'name_required' END,
  CASE WHEN channel IS NULL THEN 'channel_required' END,
  CASE WHEN status IS NULL THEN 'status_required' END,
  CASE WHEN base_template IS NULL THEN 'base_template_required' END,
  CASE WHEN created_at IS NULL THEN 'created_at_required' END,
  CASE WHEN length(name) > 255 THEN 'name_too_long' END,
  CASE WHEN name IS NOT NULL AND NOT regexp_matches(name, '\S') THEN 'name_blank' END,
  CASE WHEN channel IS NOT NULL AND channel NOT IN ('sms', 'whatsapp') THEN 'channel_invalid' END,
  CASE WHEN status IS NOT NULL AND status NOT IN ('draft', 'scheduled', 'sending', 'sent', 'failed')
       THEN 'status_invalid' END,
  CASE WHEN base_template IS NOT NULL AND NOT regexp_matches(base_template, '\S') THEN 'base_template_blank' END
], lambda x: x IS NOT NULL) AS violations
FROM campaigns
