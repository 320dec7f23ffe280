-- uses: parsed_messages
SELECT
    msg_partition,
    msg_offset,
    msg_ts,
    CASE
        WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'no_body'
        WHEN is_object THEN 'incomplete'
        ELSE 'malformed'
    END AS reason,
    array_to_string(missing, ',') AS missing_fields,
    octet_length(msg_value) AS value_bytes
FROM parsed_messages
WHERE NOT accepted
