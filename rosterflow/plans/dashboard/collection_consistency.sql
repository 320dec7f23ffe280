-- uses: collection_documents
SELECT
    batch_id,
    (sum(n) FILTER (table_name = 'age_docs'))::BIGINT AS age_count,
    (sum(n) FILTER (table_name = 'nationality_docs'))::BIGINT AS nationality_total,
    (sum(n) FILTER (table_name = 'domain_docs'))::BIGINT AS domain_total,
    CASE
        WHEN age_count = 0 AND nationality_total IS NULL AND domain_total IS NULL THEN 'empty'
        WHEN age_count IS NULL OR nationality_total IS NULL OR domain_total IS NULL THEN 'incomplete'
        WHEN nationality_total <> domain_total OR age_count > domain_total THEN 'unequal'
        ELSE 'ok'
    END AS status
FROM collection_documents
WHERE is_last_try
GROUP BY batch_id
