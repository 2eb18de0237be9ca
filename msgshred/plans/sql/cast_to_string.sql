-- Text forms of id, UTC timestamp and the (id, topic, timestamp) struct.
WITH t AS (
    SELECT topic,
           CAST(id AS VARCHAR) AS id_text,
           strftime(timezone('UTC', "timestamp"), '%Y-%m-%d %H:%M:%S')
             || CASE WHEN microsecond(timezone('UTC', "timestamp")) % 1000000 = 0 THEN ''
                     ELSE '.' || rtrim(lpad(CAST(microsecond(timezone('UTC', "timestamp")) % 1000000 AS VARCHAR), 6, '0'), '0')
                END AS ts_text
    FROM topic_messages
)
SELECT topic, id_text, ts_text,
       '{' || coalesce(id_text, 'null') || ', ' || coalesce(topic, 'null') || ', ' || coalesce(ts_text, 'null') || '}' AS struct_text
FROM t
