-- The default statement's rows: alert topics only.
SELECT topic, id, "timestamp"
FROM topic_messages
WHERE starts_with(topic, 'alerts/')
