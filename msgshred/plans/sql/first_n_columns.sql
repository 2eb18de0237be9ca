-- The first two columns of the queue message table.
SELECT content, correlationId
FROM queue_messages
