-- Rows read from each table (copies included).
SELECT 'customers' AS table_name, count(*) AS row_count FROM customers
UNION ALL
SELECT 'campaigns' AS table_name, count(*) AS row_count FROM campaigns
UNION ALL
SELECT 'outbound_messages' AS table_name, count(*) AS row_count FROM outbound_messages
UNION ALL
SELECT 'send_jobs' AS table_name, count(*) AS row_count FROM send_jobs
UNION ALL
SELECT 'queue_payloads' AS table_name, count(*) AS row_count FROM queue_payloads
UNION ALL
SELECT 'delivery_attempts' AS table_name, count(*) AS row_count FROM delivery_attempts
UNION ALL
SELECT 'status_updates' AS table_name, count(*) AS row_count FROM status_updates
UNION ALL
SELECT 'send_requests' AS table_name, count(*) AS row_count FROM send_requests
UNION ALL
SELECT 'preview_requests' AS table_name, count(*) AS row_count FROM preview_requests
UNION ALL
SELECT 'customer_patches' AS table_name, count(*) AS row_count FROM customer_patches
UNION ALL
SELECT 'intake_records' AS table_name, count(*) AS row_count FROM intake_records
