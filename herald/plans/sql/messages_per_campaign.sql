-- Distinct message ids per campaign id.
SELECT campaign_id, count(DISTINCT id) AS n FROM outbound_messages GROUP BY campaign_id
