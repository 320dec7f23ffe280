-- uses: common_email_domains
SELECT
    row_number() OVER (ORDER BY domain_count DESC, email_domain)::INT AS domain_rank,
    email_domain,
    domain_count,
    domain_count / sum(domain_count) OVER () AS share
FROM common_email_domains
QUALIFY domain_rank <= 10
