-- (queue, messageId) pairs stored more than once.
SELECT queue, messageId, any_value(jmsType) AS jms_type, count(*)::BIGINT AS deliveries
FROM queue_messages
GROUP BY queue, messageId
HAVING count(*) > 1
