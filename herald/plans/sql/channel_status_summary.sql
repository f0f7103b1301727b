-- Messages of existing campaigns per raw channel and raw status.
WITH m AS (SELECT DISTINCT id, campaign_id, status FROM outbound_messages)
SELECT c.channel, m.status, count(*) AS n FROM m JOIN campaigns c ON c.id = m.campaign_id GROUP BY ALL
