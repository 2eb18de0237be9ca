-- Distinct (topic, id, payload) with the earliest receipt time and the number of copies.
SELECT topic, id, payload, min("timestamp") AS "timestamp", count(*)::BIGINT AS copies
FROM topic_messages
GROUP BY topic, id, payload
