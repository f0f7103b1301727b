-- Attempts and failures per campaign channel in five-minute windows.
WITH a AS (SELECT DISTINCT attempt_seq, outbound_message_id, attempted_at, coalesce(ok, false) AS ok FROM delivery_attempts),
m AS (SELECT DISTINCT id, campaign_id FROM outbound_messages)
SELECT time_bucket(INTERVAL 5 MINUTES, attempted_at) AS window_start, c.channel, count(*) AS attempts,
       count(*) FILTER (WHERE NOT ok) AS failures
FROM a JOIN m ON m.id = a.outbound_message_id JOIN campaigns c ON c.id = m.campaign_id GROUP BY 1, 2
