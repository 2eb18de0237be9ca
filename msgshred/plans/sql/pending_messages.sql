-- Distinct messages on a subscriber's queue that it has not acknowledged ($client).
SELECT DISTINCT m.content, m.correlationId, m.jmsType, m.messageId, m.queue
FROM queue_messages m
JOIN subscribers s ON s.client_id = '$client' AND m.queue = 'queue://' || s.queue
WHERE m.messageId NOT IN (SELECT messageId FROM queue_acks WHERE client_id = '$client')
