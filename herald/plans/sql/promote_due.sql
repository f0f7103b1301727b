-- Status after promoting scheduled campaigns due at 2024-02-01.
SELECT id, CASE WHEN status = 'scheduled' AND scheduled_at <= TIMESTAMP '2024-02-01 00:00:00' THEN 'sending'
                ELSE status END AS status
FROM campaigns
