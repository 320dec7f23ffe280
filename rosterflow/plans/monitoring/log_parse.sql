WITH lines AS (
    SELECT DISTINCT
        *,
        regexp_extract(line_text, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}( - [A-Z]+ - | \[[A-Z]+\] )') AS prefix
    FROM log_lines
),
entries AS (
    SELECT
        log_file,
        min(line_no) AS first_line_no,
        arg_min(component, line_no) AS component,
        arg_min(prefix, line_no) AS opener,
        count(*) AS line_count,
        string_agg(substr(line_text, length(prefix) + 1), chr(10) ORDER BY line_no) AS message
    FROM (SELECT *, count(*) FILTER (prefix <> '') OVER (PARTITION BY log_file ORDER BY line_no) AS entry_no FROM lines)
    GROUP BY log_file, entry_no
)
SELECT
    log_file,
    first_line_no AS line_no,
    component,
    if(opener LIKE '0000%', NULL, try_strptime(left(opener, 23), '%Y-%m-%d %H:%M:%S,%g')) AS logged_at,
    nullif(regexp_extract(opener, '[A-Z]+'), '') AS log_level,
    line_count,
    message
FROM entries
