-- All rows stored for SCREENING.HITS, with the five envelope columns.
SELECT content, correlationId, jmsType, messageId, queue
FROM queue_messages
WHERE queue = 'queue://SCREENING.HITS'
