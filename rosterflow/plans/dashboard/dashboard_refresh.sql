-- uses: collection_documents
SELECT
    if(table_name = 'domain_docs', 'domain_pie', 'nationality_bar') AS chart,
    group_label,
    sum(n)::DOUBLE AS amount,
    sum(n) / nullif(sum(sum(n)) OVER (PARTITION BY table_name), 0) AS share,
    NULL AS caption
FROM collection_documents
WHERE is_last_try AND table_name <> 'age_docs'
GROUP BY table_name, group_label
UNION ALL
SELECT 'average_age', 'all', sum(avg_age * n) / sum(n) AS mean, NULL, printf('Average Age: %.2f years', mean)
FROM collection_documents
WHERE is_last_try AND isfinite(avg_age) AND n > 0
