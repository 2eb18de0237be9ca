-- Messages whose topic matches the MQTT filter screening/+/instant: three levels, exact first and last.
SELECT id, topic, payload, "timestamp"
FROM topic_messages
WHERE regexp_full_match(topic, 'screening/[^/]*/instant')
