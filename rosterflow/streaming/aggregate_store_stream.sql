-- uses: average_age, user_count_by_nationality, common_email_domains
SELECT 'average_age' AS collection_name, 'all' AS group_label, age_count AS n, avg_age FROM average_age
UNION ALL
SELECT 'user_count_by_nationality', nat, user_count, NULL FROM user_count_by_nationality
UNION ALL
SELECT 'common_email_domains', email_domain, domain_count, NULL FROM common_email_domains
