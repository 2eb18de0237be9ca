-- Per subscriber: distinct messages on its queue, those it acknowledged, and the rest.
WITH on_queue AS (
    SELECT DISTINCT s.client_id, s.queue, m.messageId
    FROM subscribers s JOIN queue_messages m ON m.queue = 'queue://' || s.queue
),
acked AS (SELECT DISTINCT client_id, messageId FROM queue_acks),
counts AS (
    SELECT o.client_id, count(*) AS messages, count(a.messageId) AS acknowledged
    FROM on_queue o LEFT JOIN acked a ON a.client_id = o.client_id AND a.messageId = o.messageId
    GROUP BY o.client_id
)
SELECT s.client_id, s.queue,
       coalesce(c.messages, 0)::BIGINT AS messages,
       coalesce(c.acknowledged, 0)::BIGINT AS acknowledged,
       (coalesce(c.messages, 0) - coalesce(c.acknowledged, 0))::BIGINT AS pending
FROM subscribers s LEFT JOIN counts c ON c.client_id = s.client_id
