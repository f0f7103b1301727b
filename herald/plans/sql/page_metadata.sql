-- Page 2 of 20 over sms campaigns.
SELECT 2 AS page, 20 AS page_size, count(*) AS total_count, CAST(ceil(count(*) / 20.0) AS INTEGER) AS total_pages
FROM campaigns WHERE channel = 'sms'
