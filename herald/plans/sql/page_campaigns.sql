-- First page of 20 campaigns, newest first, id descending on ties.
SELECT id, name, channel, status, scheduled_at, base_template, created_at, CAST(rnk AS INTEGER) AS position
FROM (SELECT *, row_number() OVER (ORDER BY created_at DESC, id DESC) AS rnk FROM campaigns)
WHERE rnk <= 20
