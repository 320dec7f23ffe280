WITH texts AS (
    SELECT 'documents' AS dataset, true AS is_row, text FROM documents
    UNION ALL SELECT 'pages', true, html FROM pages
    UNION ALL SELECT 'conversations', true, text FROM conversations
    UNION ALL SELECT 'log_lines', true, line_text FROM log_lines
    UNION ALL SELECT unnest(['documents', 'pages', 'conversations', 'log_lines']), NULL, ''
),
searched AS (
    SELECT *, 'email' AS data_class, regexp_extract_all(text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') AS found
    FROM texts
    UNION ALL SELECT *, 'phone', regexp_extract_all(text, '\+1 \(\d{3}\) \d{3}-\d{4}') FROM texts
    UNION ALL SELECT *, 'ipv4', regexp_extract_all(text, '\b\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}\b') FROM texts
    UNION ALL SELECT *, 'number16', regexp_extract_all(text, '\b\d{16}\b') FROM texts
)
SELECT
    dataset,
    data_class,
    count(is_row) AS rows_scanned,
    count(*) FILTER (len(found) > 0) AS rows_hit,
    sum(len(found))::BIGINT AS matches,
    len(list_distinct(flatten(list(found)))) AS distinct_values
FROM searched
GROUP BY ALL
