-- uses: parsed_messages, schema_fields
WITH objects AS (
    SELECT msg_partition, msg_offset, msg_ts, '' AS prefix, doc FROM parsed_messages WHERE is_object
    UNION ALL
    SELECT msg_partition, msg_offset, msg_ts, field_path || '.', doc -> ('$.' || field_path)
    FROM parsed_messages, schema_fields
    WHERE declared = 'object' AND json_type(doc, '$.' || field_path) = 'OBJECT'
),
members AS (
    SELECT
        msg_partition,
        msg_offset,
        msg_ts,
        member.key,
        prefix || member.key AS field_path,
        member.type LIKE '%INT' AND TRY_CAST(member.value AS INT) IS NOT NULL AS is_integer,
        CASE
            WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type)
        END AS json_type
    FROM objects, json_each(doc) member
)
SELECT
    m.field_path,
    if(declared IS NULL, 'unknown_key', 'wrong_type') AS issue,
    json_type,
    count(DISTINCT (msg_partition, msg_offset)) AS messages,
    min(msg_ts) AS first_seen,
    max(msg_ts) AS last_seen
FROM members m LEFT JOIN schema_fields f ON f.field_path = m.field_path AND m.key NOT LIKE '%.%'
WHERE declared IS NULL OR NOT (json_type IN ('null', declared) OR (declared = 'integer' AND is_integer))
GROUP BY ALL
