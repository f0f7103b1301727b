-- Counters per campaign after folding the status-update log into the messages.
WITH u AS (SELECT DISTINCT outbound_message_id, seq, status FROM status_updates),
l AS (SELECT outbound_message_id AS id, arg_max(status, seq) AS s FROM u GROUP BY 1),
m AS (SELECT DISTINCT id, campaign_id, status FROM outbound_messages),
f AS (SELECT m.id, m.campaign_id, coalesce(l.s, m.status) AS status FROM m LEFT JOIN l ON l.id = m.id)
SELECT campaign_id, count(*) AS total,
       count(*) FILTER (WHERE status = 'pending') AS pending,
       count(*) FILTER (WHERE status = 'sending') AS sending,
       count(*) FILTER (WHERE status = 'sent') AS sent,
       count(*) FILTER (WHERE status = 'failed') AS failed
FROM f GROUP BY campaign_id
