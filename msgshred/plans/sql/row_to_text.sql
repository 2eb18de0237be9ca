-- Each queue row as '[v1,v2,...]', NULL written as null, nothing escaped.
SELECT '[' || concat_ws(',',
    coalesce(content, 'null'), coalesce(correlationId, 'null'), coalesce(jmsType, 'null'),
    coalesce(messageId, 'null'), coalesce(queue, 'null')) || ']' AS text
FROM queue_messages
