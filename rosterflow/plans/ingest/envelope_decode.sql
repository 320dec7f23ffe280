SELECT
    topic,
    msg_partition,
    msg_offset,
    msg_ts,
    try(decode(msg_key)) AS key_text,
    try(decode(msg_value)) AS body_text,
    octet_length(msg_value) AS value_bytes
FROM profile_messages
