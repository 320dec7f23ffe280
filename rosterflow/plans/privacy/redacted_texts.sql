-- uses: log_parse
WITH texts AS (
    SELECT 'documents' AS dataset, doc_id AS record_id, text FROM documents
    UNION ALL BY NAME SELECT 'pages' AS dataset, page_id AS record_id, html AS text FROM pages
    UNION ALL BY NAME SELECT 'conversations' AS dataset, conv_id AS record_id, turn, text FROM conversations
    UNION ALL BY NAME
    SELECT
        log_file,
        line_no,
        contains(message, 'got record: ') AS had_record,
        regexp_replace(message, '(?s)got record: .*', 'got record: [record]') AS text
    FROM log_parse
)
SELECT
    *,
    '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}' AS email_pattern,
    '\+1 \(\d{3}\) \d{3}-\d{4}' AS phone_pattern,
    '\b\d{1,3}(\.\d{1,3}){3}\b' AS ipv4_pattern,
    '\b\d{16}\b' AS number_pattern,
    regexp_replace(text, email_pattern, '[email]', 'g') AS without_emails,
    regexp_replace(without_emails, phone_pattern, '[phone]', 'g') AS without_phones,
    regexp_replace(without_phones, ipv4_pattern, '[ipv4]', 'g') AS without_addresses,
    regexp_replace(without_addresses, number_pattern, '[number16]', 'g') AS redacted,
    coalesce(
        len(regexp_extract_all(text, email_pattern))
            + len(regexp_extract_all(without_emails, phone_pattern))
            + len(regexp_extract_all(without_phones, ipv4_pattern))
            + len(regexp_extract_all(without_addresses, number_pattern)),
        0
    ) AS replacements
FROM texts
