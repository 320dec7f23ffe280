-- uses: leaf_values
WITH needed AS (
    SELECT DISTINCT field_path, true AS is_needed
    FROM processing_register
    WHERE dataset = 'profile_messages' AND purpose IS NOT NULL
)
SELECT
    msg_partition,
    msg_offset,
    (count(value) FILTER (is_needed))::INT AS kept_values,
    (count(value) FILTER (is_needed IS NULL))::INT AS removed_values,
    coalesce(string_agg(field_path, ',' ORDER BY field_path) FILTER (is_needed IS NULL AND value IS NOT NULL), '')
        AS removed_fields
FROM leaf_values LEFT JOIN needed USING (field_path)
GROUP BY ALL
