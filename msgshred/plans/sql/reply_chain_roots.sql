-- Walk each reply's correlation chain to its root; a walk that revisits a message has no root.
WITH RECURSIVE nodes AS (
    SELECT DISTINCT messageId, correlationId, queue FROM queue_messages
),
walk(start, cur, depth, visited, looped) AS (
    SELECT messageId, messageId, 0, [messageId], false
    FROM nodes WHERE queue = 'queue://REPLIES.REVIEW'
    UNION ALL
    SELECT w.start, p.messageId, w.depth + 1, list_append(w.visited, p.messageId),
           list_contains(w.visited, p.messageId)
    FROM walk w
    JOIN nodes c ON c.messageId = w.cur
    JOIN nodes p ON p.messageId = c.correlationId
    WHERE NOT w.looped
),
ends AS (
    SELECT start, bool_or(looped) AS looped, arg_max(cur, depth) AS root_id, max(depth) AS depth
    FROM walk GROUP BY start
)
SELECT e.start AS messageId,
       CASE WHEN e.looped THEN NULL ELSE e.root_id END AS root_id,
       CASE WHEN e.looped THEN NULL ELSE n.queue END AS root_queue,
       CASE WHEN e.looped THEN NULL ELSE e.depth END::INTEGER AS depth
FROM ends e LEFT JOIN nodes n ON n.messageId = e.root_id
