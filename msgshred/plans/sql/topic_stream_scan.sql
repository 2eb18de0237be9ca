-- Every stored message of the topic screening/eu/instant (exact, case-sensitive), unchanged.
SELECT id, topic, payload, "timestamp"
FROM topic_messages
WHERE topic = 'screening/eu/instant'
