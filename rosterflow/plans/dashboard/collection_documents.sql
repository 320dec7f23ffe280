SELECT *, doc_id = max(doc_id) OVER (PARTITION BY table_name, batch_id, group_label) AS is_last_try
FROM (
    SELECT 'age_docs' AS table_name, doc_id, batch_id, 'all' AS group_label, age_count AS n, avg_age FROM age_docs
    UNION ALL
    SELECT 'nationality_docs', doc_id, batch_id, nat, user_count, NULL FROM nationality_docs
    UNION ALL
    SELECT 'domain_docs', doc_id, batch_id, email_domain, domain_count, NULL FROM domain_docs
)
