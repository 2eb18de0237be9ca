-- Payment-method fields of the JSON messages on PAYMENT.METHODS; NULL for invalid JSON.
SELECT messageId,
       CASE WHEN json_valid(content) THEN json_extract_string(content, '$.PmtMethod.Mop') END AS mop,
       CASE WHEN json_valid(content) THEN json_extract_string(content, '$.PmtMethod.MsgType') END AS msg_type,
       CASE WHEN json_valid(content) THEN json_extract_string(content, '$.PmtMethod.ProdCode') END AS prod_code
FROM queue_messages
WHERE queue = 'queue://PAYMENT.METHODS'
