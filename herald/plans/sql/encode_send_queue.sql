-- One payload per distinct pending message.
SELECT DISTINCT id AS outbound_message_id, '{"outbound_message_id":' || id || '}' AS value
FROM outbound_messages WHERE status = 'pending'
