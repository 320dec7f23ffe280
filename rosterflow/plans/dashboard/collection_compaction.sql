-- uses: collection_documents
SELECT
    table_name,
    group_label,
    count(*) AS documents,
    count(*) FILTER (NOT is_last_try) AS removed,
    sum(n)::BIGINT AS raw_total,
    (sum(n) FILTER (is_last_try))::BIGINT AS kept_total
FROM collection_documents
GROUP BY ALL
