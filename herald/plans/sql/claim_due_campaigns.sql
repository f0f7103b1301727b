-- Scheduled campaigns due at 2024-02-01.
SELECT id, name, channel, base_template FROM campaigns
WHERE status = 'scheduled' AND scheduled_at <= TIMESTAMP '2024-02-01 00:00:00'
