-- uses: log_parse
SELECT
    logged_at::DATE AS log_date,
    component,
    regexp_replace(split_part(message, chr(10), 1), '[0-9]+', '#', 'g') AS signature,
    count(*) AS entries,
    count(DISTINCT log_file) AS files,
    min(logged_at) AS first_at,
    max(logged_at) AS last_at
FROM log_parse
WHERE log_level = 'ERROR' AND logged_at IS NOT NULL
GROUP BY ALL
