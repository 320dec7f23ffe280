-- uses: schema_fields, leaf_values
SELECT
    field_path,
    count(msg_offset) AS messages,
    count(msg_offset) - count(value) AS null_count,
    count(*) FILTER (trim(value, ' ') = '') AS blank_count,
    count(DISTINCT value) AS distinct_values
FROM schema_fields LEFT JOIN leaf_values USING (field_path)
WHERE declared <> 'object'
GROUP BY field_path
