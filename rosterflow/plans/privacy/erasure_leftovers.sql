-- uses: named_requests, parsed_messages
WITH texts AS (
    SELECT DISTINCT 'log_lines' AS dataset, log_file || ':' || line_no AS record_ref, line_text AS text FROM log_lines
    UNION ALL
    SELECT
        'profile_messages',
        msg_partition || ':' || msg_offset,
        coalesce(body_text, regexp_replace(msg_value::VARCHAR, '\\x[0-9A-F]{2}', ' ', 'g'))
    FROM parsed_messages
    WHERE email IS NULL
),
found AS (
    SELECT *, lower(unnest(regexp_extract_all(text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'))) AS subject_email
    FROM texts
)
SELECT subject_email, dataset, count(DISTINCT record_ref) AS records, count(*) AS mentions
FROM found
WHERE subject_email IN (SELECT subject_email FROM named_requests WHERE kind = 'erase')
GROUP BY ALL
