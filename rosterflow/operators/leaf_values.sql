-- uses: parsed_messages, schema_fields
SELECT
    msg_partition,
    msg_offset,
    field_path,
    CASE
        WHEN declared = 'string' THEN doc ->> ('$.' || field_path)
        WHEN json_type(doc, '$.' || field_path) LIKE '%INT' THEN TRY_CAST(doc ->> ('$.' || field_path) AS INT)::VARCHAR
    END AS value
FROM parsed_messages, schema_fields
WHERE is_object AND declared <> 'object'
