-- The acknowledgement ledger computed from the whole log in one go.
WITH log AS (SELECT DISTINCT client_id, messageId, queue, acked_at FROM queue_acks)
SELECT client_id, messageId,
       arg_max(queue, struct_pack(a := acked_at, q := queue)) AS queue,
       min(acked_at) AS first_acked_at,
       max(acked_at) AS last_acked_at,
       count(DISTINCT acked_at)::BIGINT AS acks
FROM log
GROUP BY client_id, messageId
