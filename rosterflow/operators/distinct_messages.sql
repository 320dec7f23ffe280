SELECT *, CASE WHEN json_valid(body_text) THEN body_text::JSON END AS body
FROM (SELECT DISTINCT *, try(decode(msg_value)) AS body_text FROM profile_messages)
