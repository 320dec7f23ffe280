-- uses: accepted_messages
SELECT
    msg_partition,
    msg_offset,
    email,
    country,
    doc ->> '$.location.postcode' AS postcode_text,
    CASE
        WHEN trim(postcode_text, ' ') = '' THEN 'blank'
        WHEN regexp_full_match(postcode_text, '[0-9]+') THEN 'digits'
        ELSE 'text'
    END AS postcode_kind
FROM accepted_messages
WHERE postcode IS NULL AND json_type(doc, '$.location.postcode') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
