-- One page (channel 'sms', page 1, size 5) of campaigns with counters and page metadata.
WITH f AS (SELECT * FROM campaigns WHERE channel = 'sms'),
ranked AS (SELECT *, row_number() OVER (ORDER BY created_at DESC, id DESC) AS rnk FROM f),
pg AS (SELECT * FROM ranked WHERE rnk BETWEEN 1 AND 5),
m AS (SELECT DISTINCT id, campaign_id, status FROM outbound_messages),
cnt AS (
  SELECT campaign_id, count(*) AS total,
         count(*) FILTER (WHERE status = 'pending') AS pending,
         count(*) FILTER (WHERE status = 'sending') AS sending,
         count(*) FILTER (WHERE status = 'sent') AS sent,
         count(*) FILTER (WHERE status = 'failed') AS failed
  FROM m GROUP BY campaign_id)
SELECT CAST(pg.rnk AS INTEGER) AS position, pg.id, pg.name, pg.channel, pg.status, pg.scheduled_at,
       pg.base_template, pg.created_at,
       coalesce(cnt.total, 0) AS total, coalesce(cnt.pending, 0) AS pending, coalesce(cnt.sending, 0) AS sending,
       coalesce(cnt.sent, 0) AS sent, coalesce(cnt.failed, 0) AS failed,
       1 AS page, 5 AS page_size, (SELECT count(*) FROM f) AS total_count,
       CAST(ceil((SELECT count(*) FROM f) / 5.0) AS INTEGER) AS total_pages
FROM pg LEFT JOIN cnt ON cnt.campaign_id = pg.id
