-- Pending send jobs due at 2024-02-01 per campaign.
SELECT campaign_id, count(*) AS n_jobs, min(scheduled_for) AS oldest_scheduled_for, max(attempts) AS max_attempts
FROM send_jobs WHERE status = 'pending' AND scheduled_for <= TIMESTAMP '2024-02-01 00:00:00'
GROUP BY campaign_id
