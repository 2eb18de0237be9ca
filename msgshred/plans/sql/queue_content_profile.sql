-- Rows, distinct ids and NULL or blank bodies per queue and message type.
SELECT queue, jmsType AS jms_type,
       count(*)::BIGINT AS messages,
       count(DISTINCT messageId)::BIGINT AS distinct_ids,
       count(*) FILTER (WHERE content IS NULL)::BIGINT AS null_content,
       count(*) FILTER (WHERE regexp_full_match(content, '[ \t\r\n]*'))::BIGINT AS blank_content
FROM queue_messages
GROUP BY queue, jmsType
