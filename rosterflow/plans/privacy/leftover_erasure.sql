-- uses: erasure_limits, parsed_messages, log_parse
WITH texts AS (
    SELECT 'log_lines' AS dataset, log_file || ':' || line_no AS record_ref, line_count, message AS text FROM log_parse
    UNION ALL
    SELECT
        'profile_messages',
        msg_partition || ':' || msg_offset,
        NULL,
        coalesce(body_text, regexp_replace(msg_value::VARCHAR, '\\x[0-9A-F]{2}', ' ', 'g'))
    FROM parsed_messages
    WHERE email IS NULL
),
found AS (
    SELECT *, lower(unnest(regexp_extract_all(text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'))) AS subject_email
    FROM texts
)
SELECT dataset, record_ref, line_count, count(DISTINCT subject_email) AS subjects
FROM found SEMI JOIN erasure_limits USING (subject_email)
GROUP BY ALL
